WITH instants AS {{parts/first_air}}
SELECT location_id, hour(datetime_local) AS local_hour, count(*) AS hours, avg(pm2_5) AS mean_pm25
FROM instants JOIN {{parts/clock}} USING (location_id, datetime)
WHERE pm2_5 IS NOT NULL GROUP BY ALL
