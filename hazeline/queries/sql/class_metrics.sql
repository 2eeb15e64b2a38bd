WITH errors AS {{parts/usable}}
SELECT location_id, horizon, model_name, n, classes_seen, class_accuracy, class_macro_f1
FROM {{parts/scores}}
