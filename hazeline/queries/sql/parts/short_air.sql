-- The table `air` under the short names.
SELECT location_id, datetime, pm2_5 AS pm25, pm10, nitrogen_dioxide AS no2, ozone AS o3,
       carbon_monoxide AS co, sulphur_dioxide AS so2, us_aqi, european_aqi
FROM air
