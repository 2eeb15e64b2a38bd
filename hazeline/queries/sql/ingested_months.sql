SELECT feed, strftime(datetime, '%Y_%m') AS month_tag, count(*) AS hours
FROM (SELECT DISTINCT feed, location_id, unnest(times) AS datetime
      FROM {{parts/calls}} WHERE failed_month IS NULL OR month_tag < failed_month)
GROUP BY ALL
