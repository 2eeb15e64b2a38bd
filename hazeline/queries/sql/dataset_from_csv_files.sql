WITH air AS {{raw_csv_scan}},
weather AS (
    SELECT location_id, datetime, v['temperature_2m'] AS temperature_2m,
           v['relative_humidity_2m'] AS relative_humidity_2m, v['dew_point_2m'] AS dew_point_2m,
           v['pressure_msl'] AS pressure_msl, v['surface_pressure'] AS surface_pressure,
           v['precipitation'] AS precipitation, v['rain'] AS rain, v['cloud_cover'] AS cloud_cover,
           v['wind_speed_10m'] AS wind_speed_10m, v['wind_direction_10m'] AS wind_direction_10m,
           v['wind_gusts_10m'] AS wind_gusts_10m
    FROM {{parts/csv_lines}} WHERE folder = 'weather'
)
SELECT * FROM {{parts/dataset}}
