WITH hourly AS (SELECT *, location_id AS series FROM {{air_weather_join}}),
instants AS {{parts/derived}}
SELECT * FROM {{parts/frame}}
