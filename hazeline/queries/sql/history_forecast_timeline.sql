WITH forecasts AS {{live_forecast}}
SELECT *, row_number() OVER (PARTITION BY forecast_id ORDER BY point_time) AS seq
FROM (SELECT forecast_id, location_id, 'forecast' AS kind, target_time AS point_time, horizon, aqi FROM forecasts
      UNION ALL
      SELECT forecast_id, location_id, 'observed', datetime, NULL, us_aqi
      FROM {{recent_observations}} SEMI JOIN forecasts USING (forecast_id) WHERE us_aqi IS NOT NULL)
