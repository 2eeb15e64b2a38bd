-- The paired hours in the window of each valid forecast request, which is named by `series`.
SELECT forecast_id AS series, hours.*
FROM forecast_requests JOIN {{air_weather_join}} hours USING (location_id)
WHERE coalesce(history_days, 10) BETWEEN 8 AND 30
  AND datetime BETWEEN requested_at::DATE - coalesce(history_days, 10) AND requested_at
