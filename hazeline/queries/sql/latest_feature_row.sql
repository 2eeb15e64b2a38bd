WITH instants AS (SELECT * RENAME (forecast_id AS series) FROM {{live_frame}})
SELECT forecast_id, location_id, datetime AS origin_time, features
FROM (SELECT series AS forecast_id, datetime, list(value ORDER BY name) AS features
      FROM {{parts/feature_values}} GROUP BY ALL HAVING count(*) = 145)
JOIN forecast_requests USING (forecast_id)
QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY datetime DESC) = 1
