SELECT location_id, horizon, model_name, rmse, mae, r2
FROM {{parts/finite_scores}}
WHERE rmse IS NOT NULL AND model_name NOT LIKE 'Baseline%'
QUALIFY row_number() OVER (
    PARTITION BY location_id, horizon
    ORDER BY rmse, list_position(['ARIMA', 'VARMA', 'MLP', 'SVMR', 'MARS'], model_name) NULLS LAST, model_name) = 1
