WITH errors AS {{parts/usable}},
boxes AS (
    SELECT location_id, horizon, model_name, count(*) AS n, quantile_cont(abs_error, 0.25) AS q1,
           quantile_cont(abs_error, 0.5) AS median, quantile_cont(abs_error, 0.75) AS q3
    FROM errors GROUP BY ALL
),
whiskers AS (
    SELECT boxes.*,
           least(any_value(q1), min(abs_error) FILTER (abs_error >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
           greatest(any_value(q3), max(abs_error) FILTER (abs_error <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM errors JOIN boxes USING (location_id, horizon, model_name) GROUP BY ALL
)
SELECT whiskers.*, count(*) FILTER (abs_error NOT BETWEEN whisker_low AND whisker_high) AS outliers
FROM errors JOIN whiskers USING (location_id, horizon, model_name) GROUP BY ALL
