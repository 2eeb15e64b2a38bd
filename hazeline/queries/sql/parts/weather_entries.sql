-- One row per array position of each valid weather response.
SELECT response_id, request_id, location_id, fetched_at,
       generate_subscripts(times, 1) - 1 AS pos, unnest(times) AS datetime,
       unnest(m[1]) AS temperature_2m, unnest(m[2]) AS relative_humidity_2m,
       unnest(m[3]) AS dew_point_2m, unnest(m[4]) AS pressure_msl, unnest(m[5]) AS surface_pressure,
       unnest(m[6]) AS precipitation, unnest(m[7]) AS rain, unnest(m[8]) AS cloud_cover,
       unnest(m[9]) AS wind_speed_10m, unnest(m[10]) AS wind_direction_10m,
       unnest(m[11]) AS wind_gusts_10m
FROM (SELECT *, try_cast(measures AS DOUBLE[][]) AS m FROM {{parts/judged}})
WHERE verdict = 'valid' AND feed = 'weather'
