WITH days AS (
    SELECT * FROM {{parts/request_days}}
    SEMI JOIN (FROM ingest_requests WHERE start_date IS NOT NULL) USING (request_id)
),
tagged AS (
    SELECT *, (location_id, strftime(datetime, '%Y_%m')) IN (SELECT (location_id, month_tag) FROM days) AS reloaded,
           (location_id, datetime::DATE) IN (SELECT (location_id, day) FROM days) AS requested
    FROM (SELECT *, 'air' AS feed FROM {{parts/air_fetches}}
          UNION ALL BY NAME
          SELECT *, 'weather' AS feed FROM {{parts/weather_fetches}})
),
stored AS (
    SELECT * FROM tagged WHERE requested OR NOT reloaded
    QUALIFY row_number() OVER (
        PARTITION BY feed, location_id, datetime ORDER BY if(reloaded, -1, 1) * epoch_us(fetched_at)) = 1
)
SELECT location_id, datetime, strftime(datetime, '%Y_%m') AS month_tag, a.reloaded,
       a.pm2_5 AS pm25, a.us_aqi, w.temperature_2m AS temperature,
       lag(a.pm2_5) OVER series AS pm25_lag1, lead(a.us_aqi) OVER series AS target_us_aqi_t1
FROM stored a JOIN stored w USING (location_id, datetime)
WHERE a.feed = 'air' AND w.feed = 'weather'
WINDOW series AS (PARTITION BY location_id ORDER BY datetime)
