SELECT forecast_id, location_id, datetime, time_local, us_aqi, pm25, pm10,
       row_number() OVER (PARTITION BY forecast_id ORDER BY datetime) AS seq
FROM {{parts/displayed}} WHERE recency <= 72
