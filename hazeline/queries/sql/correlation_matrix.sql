WITH cells AS (
    SELECT location_id, datetime, unnest(range(12)) AS place,
           unnest(['us_aqi', 'pm25', 'pm10', 'no2', 'o3', 'co', 'so2',
                   'temperature', 'humidity', 'pressure_msl', 'rain', 'wind_speed']) AS name,
           unnest([us_aqi, pm25, pm10, no2, o3, co, so2,
                   temperature, humidity, pressure_msl, rain, wind_speed]) AS value
    FROM {{air_weather_join}}
)
SELECT location_id, a.name AS var_a, b.name AS var_b, count(a.value + b.value) AS n,
       if(count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1,
          corr(a.value, b.value), NULL) AS r
FROM cells a JOIN cells b USING (location_id, datetime)
WHERE a.place < b.place GROUP BY ALL
