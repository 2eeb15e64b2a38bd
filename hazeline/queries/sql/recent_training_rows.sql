SELECT location_id, horizon, stage, datetime, y_true,
       row_number() OVER (PARTITION BY location_id, horizon, stage ORDER BY datetime DESC) AS recency
FROM (SELECT *, unnest(CASE split WHEN 'train' THEN ['search', 'refit'] WHEN 'validation' THEN ['refit'] END) AS stage
      FROM {{chronological_split}})
QUALIFY recency <= 200
