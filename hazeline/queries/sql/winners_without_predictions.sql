SELECT location_id, horizon, model_name, rmse
FROM {{best_model_per_horizon}} ANTI JOIN {{parts/usable}} USING (location_id, horizon, model_name)
