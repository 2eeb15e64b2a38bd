SELECT DISTINCT location_id, year(datetime) AS year, month(datetime) AS month,
       count(*) OVER by_month AS hours, avg(pm2_5) OVER by_month AS mean_pm25,
       avg(pm2_5) OVER (PARTITION BY location_id, year(datetime)) AS year_mean_pm25
FROM {{parts/first_air}} WHERE pm2_5 IS NOT NULL
WINDOW by_month AS (PARTITION BY location_id, year(datetime), month(datetime))
