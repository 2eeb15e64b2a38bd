WITH air AS {{parts/first_air}}
SELECT location_id, datetime,
       if(count(COLUMNS('us_aqi|pm25|pm10')) OVER w3 = 3,
          avg(COLUMNS('us_aqi|pm25|pm10')) OVER w3, NULL) AS "\0_roll_mean_3h",
       if(count(COLUMNS('us_aqi|pm25|pm10')) OVER w3 = 3,
          stddev_samp(COLUMNS('us_aqi|pm25|pm10')) OVER w3, NULL) AS "\0_roll_std_3h",
       if(count(COLUMNS('us_aqi|pm25|pm10')) OVER w6 = 6,
          avg(COLUMNS('us_aqi|pm25|pm10')) OVER w6, NULL) AS "\0_roll_mean_6h",
       if(count(COLUMNS('us_aqi|pm25|pm10')) OVER w6 = 6,
          stddev_samp(COLUMNS('us_aqi|pm25|pm10')) OVER w6, NULL) AS "\0_roll_std_6h",
       if(count(COLUMNS('us_aqi|pm25|pm10')) OVER w24 = 24,
          avg(COLUMNS('us_aqi|pm25|pm10')) OVER w24, NULL) AS "\0_roll_mean_24h",
       if(count(COLUMNS('us_aqi|pm25|pm10')) OVER w24 = 24,
          stddev_samp(COLUMNS('us_aqi|pm25|pm10')) OVER w24, NULL) AS "\0_roll_std_24h",
       if(count(COLUMNS('us_aqi|pm25|pm10')) OVER w168 = 168,
          avg(COLUMNS('us_aqi|pm25|pm10')) OVER w168, NULL) AS "\0_roll_mean_168h",
       if(count(COLUMNS('us_aqi|pm25|pm10')) OVER w168 = 168,
          stddev_samp(COLUMNS('us_aqi|pm25|pm10')) OVER w168, NULL) AS "\0_roll_std_168h"
FROM {{parts/short_air}}
WINDOW w AS (PARTITION BY location_id ORDER BY datetime),
       w3 AS (w ROWS 2 PRECEDING), w6 AS (w ROWS 5 PRECEDING),
       w24 AS (w ROWS 23 PRECEDING), w168 AS (w ROWS 167 PRECEDING)
