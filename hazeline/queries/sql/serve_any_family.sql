WITH RECURSIVE winners AS MATERIALIZED {{parts/any_winners}},
equations AS MATERIALIZED {{parts/series_equations}},
origins AS (
    SELECT forecast_id, model_id, datetime, level, past, errors[: len(ma) * k] AS errors
    FROM {{parts/series_steps}} JOIN equations USING (model_id) JOIN forecast_requests USING (location_id)
    WHERE position >= if(k = 1, 3, 1) AND coalesce(history_days, 10) BETWEEN 8 AND 30
      AND datetime BETWEEN requested_at::DATE - coalesce(history_days, 10) AND requested_at
    QUALIFY position = max(position) OVER (PARTITION BY forecast_id, model_id)
),
ahead AS (
    SELECT *, 0 AS horizon FROM origins
    UNION ALL
    SELECT forecast_id, model_id, datetime, d * level + w[1], (w || past)[: len(past)],
           (repeat([0::DOUBLE], k) || errors)[: len(errors)], horizon + 1
    FROM (SELECT *, [list_dot_product(own, [1::DOUBLE] || past || errors) FOR own IN weights] AS w
          FROM ahead JOIN equations USING (model_id) WHERE horizon < 24)
),
banded AS (
    SELECT forecast_id, location_id, horizon, model_name, datetime AS origin_time,
           datetime + to_hours(horizon) AS target_time,
           least(greatest(level * signal_scale[1] + signal_mean[1], 0), 500) AS aqi,
           greatest(0, aqi - rmse) AS aqi_low, least(500, aqi + rmse) AS aqi_high
    FROM ahead JOIN equations USING (model_id) JOIN winners USING (location_id, horizon, model_name)
)
SELECT forecast_id, location_id, horizon, model_name, origin_time, target_time,
       round_even(round(COLUMNS('^aqi(_low|_high)?$') * 1e8) / 1e7, 0) / 10, aqi_class, severity, advice
FROM banded JOIN {{parts/classes}} ON aqi > low AND aqi <= high JOIN aqi_categories USING (aqi_class)
UNION ALL
SELECT * FROM {{live_forecast}} SEMI JOIN winners USING (location_id, horizon, model_name)
