-- What each winning series model remembers after every hour of its history, one hour at a time.
WITH RECURSIVE observed AS MATERIALIZED (
    SELECT model_id, datetime, y, z, k, weights, len(ar) AS p, len(ma) AS q, d,
           row_number() OVER history - 1 AS position, ifnull(lag(z[1]) OVER history, 0) * d AS level
    FROM (SELECT *, [(y[i] - signal_mean[i]) / signal_scale[i] FOR i IN generate_series(1, k)] AS z
          FROM (SELECT *, [us_aqi, pm2_5, pm10, nitrogen_dioxide, ozone, carbon_monoxide, sulphur_dioxide][:k] AS y
                FROM {{parts/first_air}} JOIN {{parts/series_equations}} USING (location_id)))
    WHERE list_count(y) = k
    WINDOW history AS (PARTITION BY model_id ORDER BY datetime)
),
steps AS (
    SELECT model_id, -1::BIGINT AS position, datetime, z[1] AS level, []::DOUBLE[] AS recent,
           repeat([0::DOUBLE], p * k) AS past, repeat([0::DOUBLE], greatest(q, 1) * k) AS errors
    FROM observed WHERE position = 0
    UNION ALL
    SELECT model_id, position, datetime, z[1], list_reverse(list_reverse(recent || y)[: greatest(p + d, 1) * k]),
           (w || past)[: p * k],
           ([if(position < p + d, 0, w[i] - list_dot_product(weights[i], known)) FOR i IN generate_series(1, k)]
            || errors)[: len(errors)]
    FROM (SELECT observed.*, recent, past, errors, [value - observed.level FOR value IN z] AS w,
                 [1::DOUBLE] || past || errors[: q * k] AS known
          FROM steps JOIN observed ON observed.model_id = steps.model_id AND observed.position = steps.position + 1)
)
SELECT * FROM steps WHERE position >= 0
