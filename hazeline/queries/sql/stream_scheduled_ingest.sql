WITH counted AS (
    SELECT response_id, requested_at, calls.start_date
    FROM {{parts/calls}} calls JOIN ingest_requests USING (request_id)
    WHERE failed_month IS NULL OR month_tag < failed_month
)
SELECT * EXCLUDE (fetched_at, pos, requested_at, start_date), strftime(datetime, '%Y_%m') AS month_tag
FROM (SELECT 'air_quality' AS feed, * FROM {{parts/air_entries}}
      UNION ALL BY NAME
      SELECT 'weather' AS feed, * FROM {{parts/weather_entries}})
JOIN counted USING (response_id)
QUALIFY row_number() OVER (
    PARTITION BY feed, location_id, datetime ORDER BY requested_at, request_id, start_date, pos) = 1
