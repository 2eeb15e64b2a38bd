WITH hourly AS {{parts/request_hours}}
SELECT * RENAME (series AS forecast_id) FROM {{parts/filled}}
