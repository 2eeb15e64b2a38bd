SELECT location_id,
       count(*) FILTER (stage = 'air') AS air_rows, count(*) FILTER (stage = 'weather') AS weather_rows,
       count(DISTINCT datetime) FILTER (stage = 'air') AS air_hours,
       count(DISTINCT datetime) FILTER (stage = 'weather') AS weather_hours,
       count(*) FILTER (stage = 'full') AS full_rows, count(*) FILTER (stage = 'train') AS train_rows
FROM (SELECT location_id, datetime, 'air' AS stage FROM air_readings
      UNION ALL SELECT location_id, datetime, 'weather' FROM weather_readings
      UNION ALL SELECT location_id, datetime, 'full' FROM {{air_weather_join}}
      UNION ALL SELECT location_id, datetime, 'train' FROM {{train_ready_rows}})
GROUP BY location_id
