-- The earliest-fetched air row of each hour.
SELECT * FROM {{parts/air_fetches}}
QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at) = 1
