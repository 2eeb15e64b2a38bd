WITH air AS {{parts/first_air}}
SELECT * EXCLUDE (european_aqi),
       lag(COLUMNS('^(us_aqi|pm25|pm10|no2|o3|co|so2)$'), 1) OVER w AS "\1_lag_1h",
       lag(COLUMNS('^(us_aqi|pm25|pm10|no2|o3|co|so2)$'), 3) OVER w AS "\1_lag_3h",
       lag(COLUMNS('^(us_aqi|pm25|pm10|no2|o3|co|so2)$'), 6) OVER w AS "\1_lag_6h",
       lag(COLUMNS('^(us_aqi|pm25|pm10|no2|o3|co|so2)$'), 12) OVER w AS "\1_lag_12h",
       lag(COLUMNS('^(us_aqi|pm25|pm10|no2|o3|co|so2)$'), 24) OVER w AS "\1_lag_24h",
       lag(COLUMNS('^(us_aqi|pm25|pm10|no2|o3|co|so2)$'), 168) OVER w AS "\1_lag_168h"
FROM {{parts/short_air}}
WINDOW w AS (PARTITION BY location_id ORDER BY datetime)
