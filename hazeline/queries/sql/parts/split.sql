-- The table `frame`, cut into periods per location and horizon.
SELECT location_id, horizon, datetime, row_id, y_true,
       CASE WHEN place <= train_end THEN 'train' WHEN place <= validation_end THEN 'validation'
            ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY location_id, horizon ORDER BY datetime) AS place,
             count(*) OVER (PARTITION BY location_id, horizon) AS n,
             floor(n * 0.7e0) AS train_end, floor(n * (0.7e0 + 0.1e0)) AS validation_end
      FROM (SELECT location_id, datetime, row_id, unnest([1, 6, 24]) AS horizon,
                   unnest([target_us_aqi_t1, target_us_aqi_t6, target_us_aqi_t24]) AS y_true
            FROM frame)
      WHERE y_true IS NOT NULL)
WHERE 0 < train_end AND train_end < validation_end AND validation_end < n
