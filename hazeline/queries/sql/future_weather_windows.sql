WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime) AS place,
           count(*) OVER (PARTITION BY location_id) AS n
    FROM {{parts/first_weather}}
),
origins AS (SELECT location_id, datetime, n, place + unnest(range(1, 25)) AS wanted FROM numbered)
SELECT o.location_id, o.datetime,
       list(temperature_2m ORDER BY wanted) AS temperature,
       list(relative_humidity_2m ORDER BY wanted) AS humidity,
       list(wind_speed_10m ORDER BY wanted) AS wind_speed, list(rain ORDER BY wanted) AS rain,
       count(*) FILTER (wanted > o.n) AS padded
FROM origins o JOIN numbered ON numbered.location_id = o.location_id AND place = least(wanted, o.n)
GROUP BY ALL
