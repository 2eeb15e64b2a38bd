WITH forecasts AS {{live_forecast}}
SELECT forecast_id, location_id, horizon, aqi, aqi_class, label, color, severity, advice
FROM (SELECT forecast_id, location_id, horizon, aqi, aqi_class FROM forecasts
      UNION ALL
      SELECT forecast_id, location_id, 0, us_aqi, aqi_class
      FROM {{current_conditions}} SEMI JOIN forecasts USING (forecast_id))
JOIN aqi_categories USING (aqi_class)
QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY aqi DESC, horizon = 0, horizon) = 1
