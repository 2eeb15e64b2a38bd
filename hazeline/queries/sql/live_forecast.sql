WITH instants AS (SELECT * RENAME (forecast_id AS series) FROM {{live_frame}})
SELECT series AS forecast_id, location_id, horizon, model_name, origin_time, target_time,
       round_even(round(COLUMNS('^aqi(_low|_high)?$') * 1e8) / 1e7, 0) / 10, aqi_class, severity, advice
FROM {{parts/last_hour_forecasts}} JOIN aqi_categories USING (aqi_class)
