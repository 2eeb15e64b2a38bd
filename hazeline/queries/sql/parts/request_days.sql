-- Every date that an ingest request covers.
SELECT request_id, location_id, day::DATE AS day, strftime(day, '%Y_%m') AS month_tag
FROM (SELECT *, unnest(generate_series(
                 coalesce(start_date, requested_at::DATE - coalesce(lookback_days, 2)),
                 coalesce(end_date, requested_at::DATE), INTERVAL 1 DAY)) AS day
      FROM ingest_requests WHERE (start_date IS NULL) = (end_date IS NULL))
