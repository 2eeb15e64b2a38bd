WITH signals AS (SELECT unnest(['us_aqi', 'pm25', 'pm10', 'no2', 'o3', 'co', 'so2']) AS name),
weather_names AS (
    SELECT unnest(['temperature', 'humidity', 'dew_point', 'pressure_msl', 'surface_pressure',
                   'precipitation', 'rain', 'cloud_cover', 'wind_speed', 'wind_direction', 'wind_gusts',
                   'wind_u', 'wind_v', 'temp_humidity', 'pressure_diff', 'is_raining']) AS name
),
names AS (
    FROM signals UNION FROM weather_names
    UNION SELECT format('{}_lag_{}h', name, unnest([1, 3, 6, 12, 24, 168])) FROM signals
    UNION SELECT format('{}_lag_{}h', name, unnest([1, 3, 6])) FROM weather_names
    UNION SELECT format('{}_{}h', name, unnest([3, 6, 24, 168]))
          FROM (SELECT name || unnest(['_roll_mean', '_roll_std']) AS name
                FROM signals WHERE name IN ('us_aqi', 'pm25', 'pm10'))
    UNION SELECT unnest(['hour_sin', 'hour_cos', 'day_of_week_sin', 'day_of_week_cos',
                         'month_sin', 'month_cos', 'is_weekend', 'is_dry_season'])
),
counted AS (
    SELECT location_id, unnest([1, 6, 24]) AS horizon,
           unnest([count(target_us_aqi_t1), count(target_us_aqi_t6), count(target_us_aqi_t24)]) AS frame_rows
    FROM {{air_weather_join}} LEFT JOIN {{feature_frame}} USING (location_id, datetime)
    GROUP BY location_id
)
SELECT *, 'target_us_aqi_t+' || horizon AS target_col,
       (SELECT list(name ORDER BY name) FROM names) AS feature_cols,
       floor(frame_rows * 0.7e0)::BIGINT AS train_rows,
       floor(frame_rows * (0.7e0 + 0.1e0))::BIGINT - train_rows AS validation_rows,
       frame_rows - train_rows - validation_rows AS test_rows,
       least(train_rows, validation_rows, test_rows) > 0 AS splittable
FROM counted
