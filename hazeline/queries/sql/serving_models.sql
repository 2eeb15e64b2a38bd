SELECT location_id, horizon, model_name, model_id, rmse, mae, r2, feature_cols
FROM {{parts/finite_scores}} JOIN stored_models USING (horizon, model_name)
WHERE rmse IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id, horizon ORDER BY rmse, list_position(['MLP', 'SVMR', 'MARS'], model_name)) = 1
