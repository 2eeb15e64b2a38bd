-- The table `hourly` with derived weather, and with every gap filled within its `series`.
WITH cells AS (
    SELECT *, row_number() OVER (PARTITION BY series, name ORDER BY datetime) AS place,
           if(value IS NULL, NULL, {'at': place, 'value': value}) AS point
    FROM {{parts/derived}}
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (series, location_id, datetime, is_raining))))
),
interpolated AS (
    SELECT *,
           coalesce(value, if(place - a.at <= 3 OR b.at - place <= 3,
                              a.value + (b.value - a.value) * (place - a.at) / (b.at - a.at), NULL)) AS line
    FROM (SELECT *, lag(point IGNORE NULLS) OVER w AS a, lead(point IGNORE NULLS) OVER w AS b
          FROM cells WINDOW w AS (PARTITION BY series, name ORDER BY datetime))
),
repeated AS (
    SELECT series, location_id, datetime, is_raining, name,
           coalesce(line, lag(line IGNORE NULLS) OVER w, lead(line IGNORE NULLS) OVER w) AS value
    FROM interpolated WINDOW w AS (PARTITION BY series, name ORDER BY datetime)
)
SELECT * FROM repeated
PIVOT (first(value) FOR name IN (
    'pm25', 'pm10', 'no2', 'o3', 'co', 'so2', 'us_aqi', 'european_aqi', 'temperature', 'humidity',
    'dew_point', 'pressure_msl', 'surface_pressure', 'precipitation', 'rain', 'cloud_cover',
    'wind_speed', 'wind_direction', 'wind_gusts', 'wind_u', 'wind_v', 'temp_humidity', 'pressure_diff'))
