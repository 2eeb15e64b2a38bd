-- The best recorded score of each location and horizon among the stored models of any family.
SELECT location_id, horizon, model_name, rmse
FROM {{parts/finite_scores}}
WHERE rmse IS NOT NULL
  AND ((horizon, model_name) IN (SELECT (horizon, model_name) FROM stored_models)
       OR horizon IN (1, 6, 24)
          AND (location_id, model_name) IN (SELECT (location_id, model_name) FROM series_models))
QUALIFY row_number() OVER (
    PARTITION BY location_id, horizon
    ORDER BY rmse, list_position(['ARIMA', 'VARMA', 'MLP', 'SVMR', 'MARS'], model_name)) = 1
