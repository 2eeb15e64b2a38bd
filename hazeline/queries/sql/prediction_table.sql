WITH instants AS (
    SELECT * FROM {{parts/usable}} SEMI JOIN model_scores USING (location_id, horizon, model_name)
)
SELECT * EXCLUDE (time_local) FROM instants JOIN {{parts/clock}} USING (location_id, datetime)
