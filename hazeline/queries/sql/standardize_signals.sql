WITH air AS {{parts/first_air}},
kept AS (
    SELECT * EXCLUDE (european_aqi), us_aqi AS us_aqi_restored,
           row_number() OVER (PARTITION BY location_id ORDER BY datetime)
               <= 4 * count(*) OVER (PARTITION BY location_id) // 5 AS is_fit
    FROM {{parts/short_air}} WHERE us_aqi + pm25 + pm10 + no2 + o3 + co + so2 IS NOT NULL
),
cells AS (FROM kept UNPIVOT (value FOR name IN (us_aqi, pm25, pm10, no2, o3, co, so2))),
scalers AS (
    SELECT location_id, name, avg(value) AS mean, if(count(DISTINCT value) = 1, 1, stddev_pop(value)) AS scale
    FROM cells WHERE is_fit GROUP BY ALL
)
SELECT * FROM (
    SELECT location_id, datetime, is_fit, us_aqi_restored, name, (value - mean) / scale AS score
    FROM cells JOIN scalers USING (location_id, name)
)
PIVOT (first(score) AS z FOR name IN ('us_aqi', 'pm25', 'pm10', 'no2', 'o3', 'co', 'so2'))
