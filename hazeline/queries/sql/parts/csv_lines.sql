-- The first line per folder, location and time, with its finite numbers in the map `v`.
WITH lines AS (
    SELECT * EXCLUDE (content, texts), string_split(texts[1], ',') AS header,
           generate_subscripts(texts, 1) AS number, string_split(unnest(texts), ',') AS cells
    FROM (SELECT *, string_split(replace(content, E'\r\n', E'\n'), E'\n') AS texts FROM csv_files)
)
SELECT folder, location_id, file_name, cells[list_position(header, 'datetime')] AS stamp,
       try_strptime(replace(stamp[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
           - to_minutes(coalesce(if(stamp[20] = '-', -1, 1)
               * (60 * try_cast(stamp[21:22] AS INT) + try_cast(stamp[24:25] AS INT)), 0)) AS datetime,
       map(header, [if(isfinite(x), x, NULL) FOR x IN [
           if(regexp_full_match(trim(c), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(c AS DOUBLE), NULL)
           FOR c IN list_resize(cells, len(header))]]) AS v
FROM lines
WHERE number > 1 AND datetime IS NOT NULL
  AND regexp_full_match(stamp, if(folder = 'training', '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?',
                                  '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))
QUALIFY row_number() OVER (PARTITION BY folder, location_id, datetime ORDER BY file_name, number) = 1
