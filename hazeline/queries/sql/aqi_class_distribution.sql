SELECT location_id, aqi_class, len([v FOR v IN known IF v > low AND v <= high]) AS hours,
       hours / len(known) AS share
FROM (SELECT location_id, list(us_aqi) AS known,
             unnest((SELECT list(c) FROM {{parts/classes}} c), recursive := true)
      FROM {{parts/first_air}} WHERE us_aqi IS NOT NULL GROUP BY location_id)
