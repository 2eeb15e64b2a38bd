SELECT location_id, datetime, pm2_5 AS pm25,
       lag(pm25, 1) OVER w AS pm25_lag1, lag(pm25, 6) OVER w AS pm25_lag6,
       lag(pm25, 24) OVER w AS pm25_lag24, lag(pm25, 168) OVER w AS pm25_lag168,
       if(count(pm25) OVER w3 = 3, avg(pm25) OVER w3, NULL) AS pm25_rolling_3h,
       if(count(pm25) OVER w6 = 6, avg(pm25) OVER w6, NULL) AS pm25_rolling_6h,
       if(count(pm25) OVER w24 = 24, avg(pm25) OVER w24, NULL) AS pm25_rolling_24h,
       if(count(pm25) OVER w168 = 168, avg(pm25) OVER w168, NULL) AS pm25_rolling_7d,
       if(count(pm25) OVER w24 = 24, stddev_samp(pm25) OVER w24, NULL) AS pm25_rolling_24h_std
FROM {{parts/first_air}}
WINDOW w AS (PARTITION BY location_id ORDER BY datetime),
       w3 AS (w ROWS 2 PRECEDING), w6 AS (w ROWS 5 PRECEDING),
       w24 AS (w ROWS 23 PRECEDING), w168 AS (w ROWS 167 PRECEDING)
