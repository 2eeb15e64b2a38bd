WITH scores AS {{parts/finite_scores}}
SELECT location_id, horizon, model.model_name,
       100 * (base.rmse - model.rmse) / nullif(base.rmse, 0) AS rmse_improvement,
       100 * (base.mae - model.mae) / nullif(base.mae, 0) AS mae_improvement
FROM scores model JOIN scores base USING (location_id, horizon)
WHERE base.model_name = 'Baseline_Persistence' AND model.model_name != base.model_name
