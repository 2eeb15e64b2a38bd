WITH instants AS {{parts/first_air}}
SELECT location_id,
       count(*) FILTER (is_weekend = 0) AS weekday_hours, count(*) FILTER (is_weekend = 1) AS weekend_hours,
       avg(us_aqi) FILTER (is_weekend = 0) AS weekday_aqi, avg(us_aqi) FILTER (is_weekend = 1) AS weekend_aqi,
       100 * (weekend_aqi - weekday_aqi) / nullif(weekday_aqi, 0) AS change_pct
FROM instants JOIN {{parts/time_features}} USING (location_id, datetime)
WHERE us_aqi IS NOT NULL GROUP BY location_id
