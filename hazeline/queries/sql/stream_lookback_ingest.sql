SELECT *, strftime(datetime, '%Y_%m') AS month_tag
FROM {{parts/air_fetches}} WHERE fetched_at::DATE - datetime::DATE <= 2
QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at) = 1
