WITH air AS {{parts/first_air}}, weather AS {{parts/first_weather}}
SELECT * FROM {{parts/paired}}
