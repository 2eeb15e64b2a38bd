SELECT * EXCLUDE (request_id, fetched_at, pos), strftime(datetime, '%Y_%m') AS month_tag
FROM (SELECT 'air_quality' AS feed, * FROM {{parts/air_entries}}
      UNION ALL BY NAME
      SELECT 'weather' AS feed, * FROM {{parts/weather_entries}})
QUALIFY row_number() OVER (PARTITION BY feed, location_id, datetime ORDER BY fetched_at, response_id, pos) = 1
