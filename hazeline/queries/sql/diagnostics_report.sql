SELECT location_id, horizon, model_name, if(count(error) = 0, 'no_predictions', 'ok') AS status,
       rmse, rmse_improvement, count(error) AS n, avg(error) AS bias,
       median(abs_error) AS median_abs_error, max(abs_error) AS max_abs_error,
       first(datetime ORDER BY abs_error DESC, datetime) AS worst_datetime
FROM {{best_model_per_horizon}}
LEFT JOIN {{baseline_improvement}} USING (location_id, horizon, model_name)
LEFT JOIN {{parts/usable}} USING (location_id, horizon, model_name)
GROUP BY ALL
