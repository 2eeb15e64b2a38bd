-- The wall-clock time of each location and instant in the table `instants`, also as text.
SELECT location_id, datetime,
       timezone(coalesce(timezone, 'Asia/Bangkok'), timezone('UTC', datetime)) AS datetime_local,
       printf('%s%s%02d:%02d', strftime(datetime_local, '%Y-%m-%dT%H:%M:%S'),
              if(datetime_local < datetime, '-', '+'),
              abs(date_diff('minute', datetime, datetime_local)) // 60,
              abs(date_diff('minute', datetime, datetime_local)) % 60) AS time_local
FROM (SELECT DISTINCT location_id, datetime FROM instants) LEFT JOIN locations USING (location_id)
