WITH instants AS (SELECT * FROM air_readings)
SELECT * FROM {{parts/time_features}}
