WITH feature_values AS {{parts/history_features}},
models AS (SELECT * FROM stored_models WHERE model_name = 'MARS')
SELECT series AS location_id, horizon, datetime, y_pred FROM {{parts/model_outputs}}
