-- One row per `series`, hour and existing feature of the table `instants`, which has the signals
-- and all sixteen weather columns.
WITH cells AS (
    SELECT *, name IN ('us_aqi', 'pm25', 'pm10', 'no2', 'o3', 'co', 'so2') AS is_signal,
           row_number() OVER (PARTITION BY series, name ORDER BY datetime) AS place
    FROM (SELECT * EXCLUDE (location_id, european_aqi) FROM instants)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (series, datetime))))
),
lagged AS (
    SELECT *, unnest(if(is_signal, [1, 3, 6, 12, 24, 168], [1, 3, 6])) AS n FROM cells
),
rolled AS (
    SELECT series, datetime, name, n, past[-n:] AS recent
    FROM (SELECT *, list(value) OVER (PARTITION BY series, name ORDER BY datetime ROWS 167 PRECEDING) AS past
          FROM cells WHERE name IN ('us_aqi', 'pm25', 'pm10')),
         unnest([3, 6, 24, 168]) lengths(n)
    WHERE list_count(recent) = n
)
SELECT * FROM (
    SELECT series, datetime, name, value FROM cells
    UNION ALL
    SELECT cells.series, cells.datetime, format('{}_lag_{}h', cells.name, n), lagged.value
    FROM lagged JOIN cells
      ON cells.series = lagged.series AND cells.name = lagged.name AND cells.place = lagged.place + n
    UNION ALL
    SELECT series, datetime, format('{}_roll_mean_{}h', name, n), list_avg(recent) FROM rolled
    UNION ALL
    SELECT series, datetime, format('{}_roll_std_{}h', name, n), list_stddev_samp(recent) FROM rolled
    UNION ALL
    SELECT series, datetime, name, value
    FROM (SELECT series, clock.* EXCLUDE (location_id, datetime_local, time_local)
          FROM instants JOIN {{parts/time_features}} clock USING (location_id, datetime))
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (series, datetime))))
)
WHERE value IS NOT NULL
