SELECT feed, location_id, datetime + INTERVAL 1 HOUR AS gap_start,
       lead(datetime) OVER (PARTITION BY feed, location_id ORDER BY datetime) - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', datetime, gap_end) AS missing_hours
FROM (SELECT 'air_quality' AS feed, location_id, datetime FROM air_readings
      UNION
      SELECT 'weather', location_id, datetime FROM weather_readings)
QUALIFY missing_hours > 0
