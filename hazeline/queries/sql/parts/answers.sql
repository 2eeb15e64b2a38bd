-- The attempt that answers each call.
WITH last_attempts AS (
    SELECT * FROM feed_responses
    QUALIFY row_number() OVER (
        PARTITION BY request_id, location_id, feed, start_date, end_date, if(feed = 'weather', NULL, coverage)
        ORDER BY response_id DESC) = 1
)
SELECT response_id, request_id, location_id, feed, start_date, end_date,
       coalesce(bool_or(coverage = 'regional' AND http_status >= 400
                        AND contains(body, 'No data is available for this location'))
                OVER (PARTITION BY request_id, location_id, feed, start_date, end_date), false) AS used_fallback
FROM last_attempts
QUALIFY feed = 'weather' OR if(used_fallback, coverage IS NULL, coverage = 'regional')
