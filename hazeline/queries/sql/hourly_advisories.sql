SELECT location_id, datetime, us_aqi, aqi_categories.*
FROM {{parts/first_air}}
LEFT JOIN {{parts/classes}} ON us_aqi > low AND us_aqi <= high
LEFT JOIN aqi_categories USING (aqi_class)
