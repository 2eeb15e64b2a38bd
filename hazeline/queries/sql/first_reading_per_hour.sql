SELECT kept.*, count(DISTINCT other.fetched_at) AS fetches,
       bool_or((kept.pm2_5, kept.pm10, kept.carbon_monoxide, kept.nitrogen_dioxide,
                kept.sulphur_dioxide, kept.ozone, kept.us_aqi, kept.european_aqi)
               IS DISTINCT FROM
               (other.pm2_5, other.pm10, other.carbon_monoxide, other.nitrogen_dioxide,
                other.sulphur_dioxide, other.ozone, other.us_aqi, other.european_aqi)) AS revised
FROM {{parts/first_air}} kept JOIN {{parts/air_fetches}} other USING (location_id, datetime)
GROUP BY ALL
