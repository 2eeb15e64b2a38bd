WITH predictions AS (
    SELECT location_id, horizon, datetime, 'Baseline_Persistence' AS model_name, y_true, us_aqi AS y_pred
    FROM {{chronological_split}} JOIN {{parts/first_air}} USING (location_id, datetime)
    WHERE split = 'test'
),
instants AS {{parts/errors}}
SELECT * EXCLUDE (error, time_local) FROM instants JOIN {{parts/clock}} USING (location_id, datetime)
