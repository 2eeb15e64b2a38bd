-- The table `weather` under the short names.
SELECT location_id, datetime, temperature_2m AS temperature, relative_humidity_2m AS humidity,
       dew_point_2m AS dew_point, pressure_msl, surface_pressure, precipitation, rain, cloud_cover,
       wind_speed_10m AS wind_speed, wind_direction_10m AS wind_direction,
       wind_gusts_10m AS wind_gusts
FROM weather
