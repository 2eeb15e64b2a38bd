SELECT response_id, request_id, location_id, feed, verdict,
       len(valid_times) AS hours, list_min(valid_times) AS first_hour, list_max(valid_times) AS last_hour
FROM (SELECT *, if(verdict = 'valid', times, NULL) AS valid_times FROM {{parts/judged}})
