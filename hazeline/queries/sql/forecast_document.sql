WITH forecasts AS {{live_forecast}},
instants AS (SELECT location_id, unnest([origin_time, target_time]) AS datetime FROM forecasts),
clock AS {{parts/clock}},
categories AS (
    SELECT aqi_class, aqi_class AS category_key, COLUMNS('^(label|color|severity|summary|advice)$') AS "category_\1"
    FROM aqi_categories
),
items AS (
    SELECT forecast_id, horizon AS horizon_hours, model_name AS model, aqi, aqi_low, aqi_high,
           target.time_local AS target_time_local, origin.time_local AS origin_time_local,
           categories.* EXCLUDE (aqi_class),
           round_even(round(rmse * 1e8) / 1e5, 0) / 1e3 AS metrics_rmse,
           round_even(round(mae * 1e8) / 1e5, 0) / 1e3 AS metrics_mae,
           round_even(round(r2 * 1e8) / 1e4, 0) / 1e4 AS metrics_r2
    FROM forecasts JOIN categories USING (aqi_class)
    JOIN {{serving_models}} USING (location_id, horizon, model_name)
    JOIN clock origin ON origin.location_id = forecasts.location_id AND origin.datetime = origin_time
    JOIN clock target ON target.location_id = forecasts.location_id AND target.datetime = target_time
),
present AS (
    SELECT * EXCLUDE (datetime, aqi_class, label, severity)
    FROM {{current_conditions}} LEFT JOIN categories USING (aqi_class)
)
SELECT * EXCLUDE (name, latitude, longitude, timezone), name AS location_name, latitude AS location_latitude,
       longitude AS location_longitude, coalesce(timezone, 'Asia/Bangkok') AS location_timezone
FROM (SELECT forecast_id, location_id, COLUMNS(* EXCLUDE (forecast_id, location_id)) AS "current_\0" FROM present)
JOIN (SELECT forecast_id, history_hours FROM {{forecast_request_check}}) USING (forecast_id)
JOIN (SELECT forecast_id, list(COLUMNS(* EXCLUDE (forecast_id)) ORDER BY horizon_hours) AS "forecasts_\0"
      FROM items GROUP BY forecast_id) USING (forecast_id)
JOIN (SELECT forecast_id,
             list(COLUMNS('^(time_local|us_aqi|pm25|pm10)$') ORDER BY seq) AS "recent_observations_\1"
      FROM {{recent_observations}} GROUP BY forecast_id) USING (forecast_id)
LEFT JOIN locations USING (location_id)
