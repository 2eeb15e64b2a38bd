-- The unrounded forecasts from the last hour of each `series` in the gap-filled table `instants`.
WITH origins AS (SELECT series, location_id, max(datetime) AS datetime FROM instants GROUP BY ALL),
feature_values AS (SELECT * FROM {{parts/feature_values}} SEMI JOIN origins USING (series, datetime)),
models AS (SELECT * FROM stored_models)
SELECT series, location_id, horizon, model_name, datetime AS origin_time,
       datetime + to_hours(horizon) AS target_time, y_pred AS aqi,
       greatest(0, y_pred - rmse) AS aqi_low, least(500, y_pred + rmse) AS aqi_high, aqi_class
FROM {{parts/model_outputs}}
JOIN origins USING (series, datetime)
JOIN {{serving_models}} USING (location_id, horizon, model_name)
JOIN {{parts/classes}} ON y_pred > low AND y_pred <= high
