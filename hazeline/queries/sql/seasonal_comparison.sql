SELECT location_id, scheme, period, count(*) AS hours, avg(us_aqi) AS mean_us_aqi, avg(pm2_5) AS mean_pm25
FROM (SELECT *, unnest(['season', 'dry_wet']) AS scheme,
             unnest([CASE WHEN month(datetime) IN (12, 1, 2) THEN 'winter' WHEN month(datetime) <= 5 THEN 'spring'
                          WHEN month(datetime) <= 8 THEN 'summer' ELSE 'autumn' END,
                     if(month(datetime) BETWEEN 5 AND 10, 'wet', 'dry')]) AS period
      FROM {{parts/first_air}})
GROUP BY ALL
