WITH versions AS (
    SELECT 'air' AS feed, * FROM {{parts/air_entries}}
    UNION ALL BY NAME SELECT 'weather' AS feed, * FROM {{parts/weather_entries}}
    UNION ALL BY NAME SELECT 'air' AS feed, * EXCLUDE (fetched_at) FROM {{parts/first_air}}
    UNION ALL BY NAME SELECT 'weather' AS feed, * EXCLUDE (fetched_at) FROM {{parts/first_weather}}
),
-- Each request stands in for a location, so that the feeds pair within it.
seen AS (
    SELECT forecast_id AS location_id, datetime, feed, response_id IS NOT NULL AS is_fetched,
           if(isfinite(COLUMNS(versions.* EXCLUDE (feed, response_id, request_id, location_id, fetched_at, pos, datetime))),
              COLUMNS(versions.* EXCLUDE (feed, response_id, request_id, location_id, fetched_at, pos, datetime)), NULL)
    FROM forecast_requests JOIN versions USING (location_id)
    WHERE coalesce(history_days, 10) BETWEEN 8 AND 30 AND ifnull(fetched_at <= requested_at, true)
      AND datetime BETWEEN requested_at::DATE - coalesce(history_days, 10) AND requested_at
    QUALIFY row_number() OVER (
        PARTITION BY forecast_id, feed, datetime ORDER BY fetched_at DESC, response_id DESC, pos) = 1
),
air AS (FROM seen WHERE feed = 'air'),
weather AS (FROM seen WHERE feed = 'weather'),
hourly AS (
    SELECT forecast_id AS series, forecast_requests.location_id, paired.* EXCLUDE (location_id)
    FROM {{parts/paired}} paired JOIN forecast_requests ON paired.location_id = forecast_id
),
instants AS {{parts/filled}},
counts AS (
    SELECT location_id AS series, count_if(air.is_fetched)::BIGINT AS air_fetched,
           count_if(weather.is_fetched)::BIGINT AS weather_fetched
    FROM air JOIN weather USING (location_id, datetime) GROUP BY ALL
)
SELECT series AS forecast_id, location_id, horizon, model_name, origin_time, target_time,
       round_even(round(COLUMNS('^aqi(_low|_high)?$') * 1e8) / 1e7, 0) / 10, aqi_class, severity, advice,
       air_fetched, weather_fetched
FROM {{parts/last_hour_forecasts}} JOIN aqi_categories USING (aqi_class) JOIN counts USING (series)
