WITH answered AS {{parts/calls}},
done AS (SELECT * FROM answered WHERE failed_month IS NULL OR month_tag < failed_month),
entries AS (
    SELECT *, row_number() OVER (
                  PARTITION BY feed, location_id, datetime ORDER BY requested_at, request_id) = 1 AS is_new
    FROM (SELECT request_id, feed, month_tag, unnest(times) AS datetime FROM done)
    JOIN ingest_requests USING (request_id)
)
SELECT r.request_id, r.location_id,
       CASE WHEN (r.start_date IS NULL) != (r.end_date IS NULL) THEN 'rejected'
            WHEN r.request_id IN (SELECT request_id FROM answered WHERE failed_month IS NOT NULL) THEN 'failed'
            ELSE 'ok' END AS status,
       (SELECT count(DISTINCT month_tag) FROM done WHERE done.request_id = r.request_id) AS months_done,
       counts.*
FROM ingest_requests r, LATERAL (
    SELECT count(*) FILTER (feed = 'air_quality') AS air_rows,
           count(DISTINCT (month_tag, datetime)) FILTER (feed = 'weather') AS weather_rows,
           count(*) FILTER (feed = 'air_quality' AND is_new) AS air_inserted,
           count(*) FILTER (feed = 'weather' AND is_new) AS weather_inserted
    FROM entries WHERE entries.request_id = r.request_id
) counts
