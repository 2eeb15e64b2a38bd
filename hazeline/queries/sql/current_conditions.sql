SELECT shown.* EXCLUDE (recency), label, severity
FROM {{parts/displayed}} shown LEFT JOIN aqi_categories USING (aqi_class)
WHERE recency = 1
