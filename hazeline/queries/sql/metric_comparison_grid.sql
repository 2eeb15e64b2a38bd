WITH models AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY list_position(
                  ['Baseline_Persistence', 'ARIMA', 'VARMA', 'VARMAX', 'MLP', 'SVMR', 'MARS'], model_name)
                  NULLS LAST, model_name) AS display_rank
    FROM (SELECT DISTINCT location_id, model_name FROM model_scores)
)
SELECT location_id, horizon, model_name, display_rank,
       unnest(['mae', 'rmse', 'r2', 'class_macro_f1']) AS metric,
       unnest([mae, rmse, r2, class_macro_f1]) AS value
FROM models JOIN (SELECT DISTINCT location_id, horizon FROM model_scores) USING (location_id)
LEFT JOIN {{parts/finite_scores}} USING (location_id, horizon, model_name)
