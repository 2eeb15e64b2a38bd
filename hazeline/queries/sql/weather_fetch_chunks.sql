SELECT request_id, location_id, month_tag, min(day) AS chunk_start, max(day) AS chunk_end, count(*) AS days
FROM (SELECT *, (row_number() OVER (PARTITION BY request_id, month_tag ORDER BY day) - 1) // 20 AS chunk
      FROM {{parts/request_days}})
GROUP BY request_id, location_id, month_tag, chunk
