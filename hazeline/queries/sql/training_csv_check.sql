SELECT file_id, location_id,
       [c FOR c IN ['datetime', 'us_aqi', 'pm25', 'pm10', 'no2', 'o3', 'co', 'so2']
        IF NOT list_contains(header, c)] AS missing_columns,
       len(missing_columns) = 0 AS accepted,
       [c FOR c IN ['temperature', 'humidity', 'dew_point', 'pressure_msl', 'surface_pressure',
                    'precipitation', 'rain', 'cloud_cover', 'wind_speed', 'wind_direction', 'wind_gusts']
        IF list_contains(header, c)] AS weather_columns,
       len([line FOR line IN lines[2:] IF line != '']) AS data_lines
FROM (SELECT *, string_split(replace(content, E'\r\n', E'\n'), E'\n') AS lines,
             string_split(lines[1], ',') AS header
      FROM csv_files WHERE folder = 'training')
