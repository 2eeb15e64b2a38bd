SELECT scores.* REPLACE (nullif(prediction_path, '') AS prediction_path, nullif(notes, '') AS notes),
       row_number() OVER (PARTITION BY location_id, horizon ORDER BY scores.rmse NULLS LAST, model_name) AS rmse_rank,
       winner.rmse IS NOT NULL AS is_winner
FROM {{parts/finite_scores}} scores
LEFT JOIN {{best_model_per_horizon}} winner USING (location_id, horizon, model_name)
