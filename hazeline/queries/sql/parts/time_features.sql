-- The local-time features of the table `instants`.
SELECT *,
       sin(2 * pi() * hour(datetime_local) / 24) AS hour_sin,
       cos(2 * pi() * hour(datetime_local) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(datetime_local) - 1) / 7) AS day_of_week_sin,
       cos(2 * pi() * (isodow(datetime_local) - 1) / 7) AS day_of_week_cos,
       sin(2 * pi() * month(datetime_local) / 12) AS month_sin,
       cos(2 * pi() * month(datetime_local) / 12) AS month_cos,
       if(isodow(datetime_local) >= 6, 1, 0) AS is_weekend,
       if(month(datetime_local) BETWEEN 5 AND 10, 0, 1) AS is_dry_season
FROM {{parts/clock}}
