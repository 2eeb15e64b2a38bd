WITH weather AS {{parts/first_weather}},
hourly AS (SELECT *, location_id AS series FROM {{parts/short_weather}})
SELECT * EXCLUDE (series),
       [lag(COLUMNS(* EXCLUDE (location_id, datetime, series)), 1) OVER w,
        lag(COLUMNS(* EXCLUDE (location_id, datetime, series)), 3) OVER w,
        lag(COLUMNS(* EXCLUDE (location_id, datetime, series)), 6) OVER w] AS "\0_lags"
FROM {{parts/derived}}
WINDOW w AS (PARTITION BY location_id ORDER BY datetime)
