WITH spans AS (
    SELECT location_id, horizon, model_name, list(error) AS errors, avg(error) AS bias,
           min(error) - if(min(error) = max(error), 0.5, 0) AS lo,
           max(error) + if(min(error) = max(error), 0.5, 0) AS hi
    FROM {{parts/won}} GROUP BY ALL
)
SELECT location_id, horizon, model_name, bin, lo + bin * (hi - lo) / 45 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 45 AS bin_high,
       len([e FOR e IN errors IF least(44, floor((e - lo) * 45 / (hi - lo))) = bin]) AS n, bias
FROM (SELECT *, unnest(range(45)) AS bin FROM spans)
