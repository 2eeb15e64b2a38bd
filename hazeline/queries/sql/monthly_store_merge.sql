SELECT * EXCLUDE (file_name, fetched_at), strftime(datetime, '%Y_%m') AS month_tag
FROM (SELECT *, 'stored' AS origin FROM {{raw_csv_scan}}
      UNION ALL BY NAME
      SELECT *, 'inserted' AS origin FROM {{parts/first_air}})
QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY origin = 'inserted') = 1
