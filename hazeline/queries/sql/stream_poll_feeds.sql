WITH polled AS (
    SELECT *, fetched_at::DATE - datetime::DATE > 2 AS late
    FROM (SELECT 'air_quality' AS feed, location_id, datetime, fetched_at FROM air_readings
          UNION
          SELECT 'weather', location_id, datetime, fetched_at FROM weather_readings)
),
ranked AS (
    SELECT *, min(fetched_at) FILTER (NOT late) OVER (PARTITION BY feed, location_id, datetime) AS stored_at
    FROM polled
)
SELECT feed, location_id, fetched_at, count(*) AS hours_fetched,
       count(*) FILTER (late) AS hours_late,
       count(*) FILTER (fetched_at = stored_at) AS hours_inserted,
       count(*) FILTER (NOT late AND fetched_at > stored_at) AS hours_known
FROM ranked GROUP BY ALL
