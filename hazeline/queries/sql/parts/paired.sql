-- The hours that both tables `air` and `weather` have.
SELECT * FROM {{parts/short_air}} JOIN {{parts/short_weather}} USING (location_id, datetime)
