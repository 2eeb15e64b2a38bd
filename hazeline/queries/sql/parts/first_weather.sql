-- The earliest-fetched weather row of each hour.
SELECT * FROM {{parts/weather_fetches}}
QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at) = 1
