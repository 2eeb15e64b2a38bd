WITH frame AS {{feature_frame}}
SELECT * FROM {{parts/split}}
