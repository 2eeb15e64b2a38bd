WITH won AS {{parts/won}},
models AS (
    SELECT DISTINCT location_id, horizon, model_name, (SELECT list(aqi_class) FROM {{parts/classes}}) AS classes
    FROM won
),
cells AS (SELECT *, unnest(classes) AS pred_class FROM (SELECT *, unnest(classes) AS true_class FROM models))
SELECT location_id, horizon, model_name, true_class, pred_class, count(datetime) AS n,
       n / greatest(sum(count(datetime)) OVER (PARTITION BY location_id, horizon, true_class), 1) AS rate
FROM cells LEFT JOIN won USING (location_id, horizon, model_name, true_class, pred_class)
GROUP BY location_id, horizon, model_name, true_class, pred_class
