SELECT forecast_id, location_id, days AS history_days,
       CASE WHEN NOT is_valid THEN 'bad_history_days' WHEN hours IS NULL THEN 'no_rows'
            WHEN hours < 169 THEN 'too_short' ELSE 'ok' END AS status,
       if(is_valid, (requested_at::DATE - days)::TIMESTAMP, NULL) AS window_start,
       if(is_valid, coalesce(hours, 0), NULL) AS history_hours, last_hour
FROM (SELECT *, coalesce(history_days, 10) AS days, days BETWEEN 8 AND 30 AS is_valid FROM forecast_requests)
LEFT JOIN (SELECT series AS forecast_id, count(*) AS hours, max(datetime) AS last_hour
           FROM {{parts/request_hours}} GROUP BY series) USING (forecast_id)
