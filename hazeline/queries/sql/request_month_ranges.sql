SELECT request_id, location_id, month_tag, min(day) AS range_start, max(day) AS range_end
FROM {{parts/request_days}} GROUP BY ALL
