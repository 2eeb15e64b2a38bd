WITH accepted AS (SELECT * FROM csv_files SEMI JOIN (FROM {{training_csv_check}} WHERE accepted) USING (file_id)),
instants AS (WITH csv_files AS (FROM accepted) FROM {{parts/csv_lines}})
SELECT location_id, datetime AS datetime_utc, datetime_local,
       v['us_aqi'] AS us_aqi, v['pm25'] AS pm25, v['pm10'] AS pm10, v['no2'] AS no2, v['o3'] AS o3,
       v['co'] AS co, v['so2'] AS so2, v['temperature'] AS temperature, v['humidity'] AS humidity,
       v['dew_point'] AS dew_point, v['pressure_msl'] AS pressure_msl,
       v['surface_pressure'] AS surface_pressure, v['precipitation'] AS precipitation,
       v['rain'] AS rain, v['cloud_cover'] AS cloud_cover, v['wind_speed'] AS wind_speed,
       v['wind_direction'] AS wind_direction, v['wind_gusts'] AS wind_gusts
FROM instants JOIN {{parts/clock}} USING (location_id, datetime)
