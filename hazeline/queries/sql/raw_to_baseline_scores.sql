WITH hourly AS (
    SELECT *, location_id AS series
    FROM {{air_weather_join}} SEMI JOIN {{train_ready_rows}} USING (location_id, datetime)
),
instants AS {{parts/derived}},
frame AS {{parts/frame}},
predictions AS (
    SELECT location_id, horizon, 'baseline' AS model_name, y_true, us_aqi AS y_pred
    FROM {{parts/split}} JOIN hourly USING (location_id, datetime) WHERE split = 'test'
),
errors AS {{parts/errors}}
SELECT location_id, horizon, n AS test_rows, mae, mse, rmse, r2, class_accuracy, class_macro_f1
FROM {{parts/scores}}
