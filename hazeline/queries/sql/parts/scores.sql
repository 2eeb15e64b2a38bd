-- All scores of each model in the table `errors`.
WITH classes AS (
    SELECT location_id, horizon, model_name, class, avg(if(true_class = pred_class, 1, 0)) AS f1
    FROM (SELECT *, unnest([true_class, pred_class]) AS class FROM errors) GROUP BY ALL
)
SELECT * FROM (
    SELECT location_id, horizon, model_name, count(*) AS n, avg(abs_error) AS mae,
           avg(error ** 2) AS mse, sqrt(mse) AS rmse, avg(error) AS bias,
           CASE WHEN n = 1 THEN NULL WHEN count(DISTINCT y_true) = 1 THEN if(max(abs_error) = 0, 1, 0)
                ELSE 1 - sum(error ** 2) / (n * var_pop(y_true)) END AS r2,
           count(*) FILTER (true_class = pred_class) / n AS class_accuracy
    FROM errors GROUP BY location_id, horizon, model_name
)
JOIN (SELECT location_id, horizon, model_name, count(*) AS classes_seen, avg(f1) AS class_macro_f1
      FROM classes GROUP BY ALL) USING (location_id, horizon, model_name)
