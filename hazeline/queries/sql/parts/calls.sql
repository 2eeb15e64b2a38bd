-- Each planned call with its answer, and the first month in which its request had a call fail.
WITH calls AS (
    SELECT request_id, location_id, month_tag, 'air_quality' AS feed,
           range_start AS start_date, range_end AS end_date
    FROM {{request_month_ranges}}
    UNION ALL
    SELECT request_id, location_id, month_tag, 'weather', chunk_start, chunk_end
    FROM {{weather_fetch_chunks}}
)
SELECT *, min(month_tag) FILTER (verdict IS DISTINCT FROM 'valid')
          OVER (PARTITION BY request_id) AS failed_month
FROM calls
LEFT JOIN {{parts/answers}} USING (request_id, location_id, feed, start_date, end_date)
LEFT JOIN (SELECT response_id, http_status, doc, verdict, times FROM {{parts/judged}})
    USING (response_id)
