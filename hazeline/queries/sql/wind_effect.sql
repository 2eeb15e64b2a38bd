SELECT location_id,
       CASE WHEN degrees < 22.5 THEN 'N' WHEN degrees < 67.5 THEN 'NE' WHEN degrees < 112.5 THEN 'E'
            WHEN degrees < 157.5 THEN 'SE' WHEN degrees < 202.5 THEN 'S' WHEN degrees < 247.5 THEN 'SW'
            WHEN degrees < 292.5 THEN 'W' WHEN degrees < 337.5 THEN 'NW' ELSE 'N' END AS sector,
       least(greatest(floor(wind_speed / 2), 0), 3)::INT AS speed_band,
       count(*) AS hours, avg(us_aqi) AS mean_us_aqi
FROM (SELECT *, (wind_direction % 360 + 360) % 360 AS degrees FROM {{air_weather_join}})
WHERE us_aqi + wind_direction + wind_speed IS NOT NULL GROUP BY ALL
