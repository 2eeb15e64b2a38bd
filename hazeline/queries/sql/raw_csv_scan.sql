SELECT location_id, datetime, file_name, v['pm2_5'] AS pm2_5, v['pm10'] AS pm10,
       v['carbon_monoxide'] AS carbon_monoxide, v['nitrogen_dioxide'] AS nitrogen_dioxide,
       v['sulphur_dioxide'] AS sulphur_dioxide, v['ozone'] AS ozone, v['us_aqi'] AS us_aqi,
       v['european_aqi'] AS european_aqi
FROM {{parts/csv_lines}} WHERE folder = 'air_quality'
