-- The existing features of every paired hour; `series` is the location.
WITH hourly AS (SELECT *, location_id AS series FROM {{air_weather_join}}),
instants AS {{parts/derived}}
SELECT * FROM {{parts/feature_values}}
