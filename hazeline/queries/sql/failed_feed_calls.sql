SELECT request_id, location_id, feed, start_date, end_date, response_id, http_status,
       coalesce(verdict, 'no_response') AS reason, json_extract_string(doc, '$.reason') AS detail
FROM {{parts/calls}} WHERE verdict IS DISTINCT FROM 'valid'
