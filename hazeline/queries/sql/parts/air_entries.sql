-- One row per array position of each valid air response.
SELECT response_id, request_id, location_id, fetched_at,
       generate_subscripts(times, 1) - 1 AS pos, unnest(times) AS datetime,
       unnest(m[1]) AS pm2_5, unnest(m[2]) AS pm10, unnest(m[3]) AS carbon_monoxide,
       unnest(m[4]) AS nitrogen_dioxide, unnest(m[5]) AS sulphur_dioxide, unnest(m[6]) AS ozone,
       unnest(m[7]) AS us_aqi, unnest(m[8]) AS european_aqi
FROM (SELECT *, try_cast(measures AS DOUBLE[][]) AS m FROM {{parts/judged}})
WHERE verdict = 'valid' AND feed = 'air_quality'
