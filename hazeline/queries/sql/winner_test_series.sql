SELECT location_id, horizon, model_name, datetime, y_true, y_pred, mae, rmse, r2,
       row_number() OVER (PARTITION BY location_id, horizon ORDER BY datetime) AS seq, seq <= 168 AS in_zoom
FROM {{parts/usable}} JOIN {{best_model_per_horizon}} USING (location_id, horizon, model_name)
