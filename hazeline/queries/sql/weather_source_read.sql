SELECT entries.* EXCLUDE (fetched_at, pos)
FROM {{parts/weather_entries}} entries JOIN {{parts/answers}} USING (response_id, request_id, location_id)
QUALIFY row_number() OVER (
    PARTITION BY request_id, location_id, datetime ORDER BY start_date, response_id, pos) = 1
