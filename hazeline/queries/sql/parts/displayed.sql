-- The live frame's reported measures with local time, rounded to 8 places and then half to even.
WITH instants AS {{live_frame}}
SELECT forecast_id, location_id, datetime, time_local, aqi_class,
       round_even(round(COLUMNS('^(us_aqi|temperature|humidity)$') * 1e8) / 1e7, 0) / 10,
       round_even(round(COLUMNS('^(pm25|pm10|no2|o3|wind_speed|rain)$') * 1e8) / 1e6, 0) / 100,
       row_number() OVER (PARTITION BY forecast_id ORDER BY datetime DESC) AS recency
FROM instants JOIN {{parts/clock}} USING (location_id, datetime)
LEFT JOIN {{parts/classes}} ON us_aqi > low AND us_aqi <= high
