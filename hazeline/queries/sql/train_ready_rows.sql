SELECT * FROM {{ml_ready_dataset}}
WHERE COLUMNS('^(pm25_.*|pressure_diff|target_.*)$') IS NOT NULL
