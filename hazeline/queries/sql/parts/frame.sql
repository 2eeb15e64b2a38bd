-- The training rows of the table `instants`, whose `series` is the location.
SELECT location_id, datetime, row_id, target_us_aqi_t1, target_us_aqi_t6, target_us_aqi_t24, features
FROM (SELECT series, location_id, datetime, row_number() OVER w - 1 AS row_id,
             lead(us_aqi, 1) OVER w AS target_us_aqi_t1, lead(us_aqi, 6) OVER w AS target_us_aqi_t6,
             lead(us_aqi, 24) OVER w AS target_us_aqi_t24
      FROM instants WINDOW w AS (PARTITION BY series ORDER BY datetime))
JOIN (SELECT series, datetime, list(value ORDER BY name) AS features
      FROM {{parts/feature_values}} GROUP BY ALL HAVING count(*) = 145) USING (series, datetime)
WHERE coalesce(target_us_aqi_t1, target_us_aqi_t6, target_us_aqi_t24) IS NOT NULL
