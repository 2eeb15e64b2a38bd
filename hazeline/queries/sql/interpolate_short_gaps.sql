WITH cells AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, name ORDER BY datetime) AS place,
           if(value IS NULL, NULL, {'at': place, 'value': value}) AS point
    FROM {{parts/first_air}}
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (location_id, datetime, fetched_at))))
),
filled AS (
    SELECT *,
           CASE WHEN value IS NULL AND (place - a.at <= 3 OR b.at - place <= 3)
                THEN coalesce(a.value + (b.value - a.value) * (place - a.at) / (b.at - a.at), a.value, b.value)
           END AS fill
    FROM (SELECT *, lag(point IGNORE NULLS) OVER w AS a, lead(point IGNORE NULLS) OVER w AS b
          FROM cells WINDOW w AS (PARTITION BY location_id, name ORDER BY datetime))
)
SELECT * FROM (
    SELECT location_id, datetime, name, coalesce(value, fill) AS value,
           count(fill) OVER (PARTITION BY location_id, datetime) AS filled_cells
    FROM filled
)
PIVOT (first(value) FOR name IN ('pm2_5', 'pm10', 'carbon_monoxide', 'nitrogen_dioxide',
                                 'sulphur_dioxide', 'ozone', 'us_aqi', 'european_aqi'))
