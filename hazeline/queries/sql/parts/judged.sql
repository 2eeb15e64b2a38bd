-- Each distinct response with its verdict, its member `hourly` and its parsed times.
SELECT *,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status != 200 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(hourly) IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
            WHEN json_type(hourly, '$.time') IS DISTINCT FROM 'ARRAY' THEN 'no_time'
            WHEN list_bool_or([json_type(m) != 'ARRAY' OR json_array_length(m) != len(times)
                               FOR m IN measures]) THEN 'ragged'
            WHEN list_count(times) < len(times) THEN 'bad_time'
            ELSE 'valid' END AS verdict
FROM (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc, json_extract(doc, '$.hourly') AS hourly,
           [if(regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?'),
               try_strptime(t, ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']), NULL)
            FOR t IN json_extract_string(hourly, '$.time[*]')] AS times,
           if(feed = 'weather',
              json_extract(hourly, ['temperature_2m', 'relative_humidity_2m', 'dew_point_2m',
                  'pressure_msl', 'surface_pressure', 'precipitation', 'rain', 'cloud_cover',
                  'wind_speed_10m', 'wind_direction_10m', 'wind_gusts_10m']),
              json_extract(hourly, ['pm2_5', 'pm10', 'carbon_monoxide', 'nitrogen_dioxide',
                  'sulphur_dioxide', 'ozone', 'us_aqi', 'european_aqi'])) AS measures
    FROM (SELECT DISTINCT * FROM feed_responses)
)
