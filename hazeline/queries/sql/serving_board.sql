SELECT location_id, horizon, model_name, scores.rmse, mae, r2,
       row_number() OVER (PARTITION BY location_id, horizon ORDER BY scores.rmse, model_name) AS rmse_rank,
       winners.rmse IS NOT NULL AS is_serving
FROM {{parts/finite_scores}} scores
LEFT JOIN {{parts/any_winners}} winners USING (location_id, horizon, model_name)
