-- The processed dataset of the tables `air` and `weather`.
WITH hourly AS (SELECT *, location_id AS series FROM {{parts/paired}}),
windowed AS (
    SELECT * EXCLUDE (series),
           lag(pm25, 1) OVER w AS pm25_lag1, lag(pm25, 6) OVER w AS pm25_lag6,
           lag(pm25, 24) OVER w AS pm25_lag24, lag(pm25, 168) OVER w AS pm25_lag168,
           if(count(pm25) OVER w3 = 3, avg(pm25) OVER w3, NULL) AS pm25_rolling_3h,
           if(count(pm25) OVER w6 = 6, avg(pm25) OVER w6, NULL) AS pm25_rolling_6h,
           if(count(pm25) OVER w24 = 24, avg(pm25) OVER w24, NULL) AS pm25_rolling_24h,
           if(count(pm25) OVER w168 = 168, avg(pm25) OVER w168, NULL) AS pm25_rolling_7d,
           if(count(pm25) OVER w24 = 24, stddev_samp(pm25) OVER w24, NULL) AS pm25_rolling_24h_std,
           lag(pm10, 1) OVER w AS pm10_lag1, lag(pm10, 24) OVER w AS pm10_lag24,
           lead(COLUMNS('^(pm25|us_aqi)$'), 1) OVER w AS "target_\1_t1",
           lead(COLUMNS('^(pm25|us_aqi)$'), 6) OVER w AS "target_\1_t6",
           lead(COLUMNS('^(pm25|us_aqi)$'), 24) OVER w AS "target_\1_t24"
    FROM {{parts/derived}}
    WINDOW w AS (PARTITION BY location_id ORDER BY datetime),
           w3 AS (w ROWS 2 PRECEDING), w6 AS (w ROWS 5 PRECEDING),
           w24 AS (w ROWS 23 PRECEDING), w168 AS (w ROWS 167 PRECEDING)
),
classes AS {{parts/classes}}
SELECT windowed.*,
       year(datetime) AS year, month(datetime) AS month, day(datetime) AS day,
       hour(datetime) AS hour, isodow(datetime) - 1 AS day_of_week,
       if(isodow(datetime) >= 6, 1, 0) AS is_weekend,
       CASE WHEN month(datetime) IN (12, 1, 2) THEN 'winter' WHEN month(datetime) <= 5 THEN 'spring'
            WHEN month(datetime) <= 8 THEN 'summer' ELSE 'autumn' END AS season,
       if(month(datetime) BETWEEN 5 AND 10, 0, 1) AS is_dry_season,
       c1.aqi_class AS target_aqi_class_t1, c6.aqi_class AS target_aqi_class_t6,
       c24.aqi_class AS target_aqi_class_t24
FROM windowed
LEFT JOIN classes c1 ON target_us_aqi_t1 > c1.low AND target_us_aqi_t1 <= c1.high
LEFT JOIN classes c6 ON target_us_aqi_t6 > c6.low AND target_us_aqi_t6 <= c6.high
LEFT JOIN classes c24 ON target_us_aqi_t24 > c24.low AND target_us_aqi_t24 <= c24.high
