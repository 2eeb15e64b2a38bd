WITH errors AS {{parts/usable}}
SELECT location_id, horizon, model_name, n, mae, mse, rmse, r2, bias FROM {{parts/scores}}
