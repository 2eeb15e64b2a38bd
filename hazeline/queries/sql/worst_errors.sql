SELECT *, row_number() OVER (PARTITION BY location_id, horizon ORDER BY abs_error DESC, datetime) AS error_rank
FROM {{parts/won}}
QUALIFY error_rank <= 20
