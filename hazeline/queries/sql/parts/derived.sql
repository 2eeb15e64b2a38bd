-- The table `hourly`, whose timelines are told apart by `series`, with derived weather.
SELECT *,
       -wind_speed * sin(radians(wind_direction)) AS wind_u,
       -wind_speed * cos(radians(wind_direction)) AS wind_v,
       temperature * humidity AS temp_humidity,
       pressure_msl - lag(pressure_msl) OVER (PARTITION BY series ORDER BY datetime) AS pressure_diff,
       if(rain > 0, 1, 0) AS is_raining
FROM hourly
