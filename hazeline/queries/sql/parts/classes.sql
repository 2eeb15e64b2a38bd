-- The health classes: each holds the values above `low`, up to and including `high`.
SELECT aqi_class, low::DOUBLE AS low, high::DOUBLE AS high
FROM (VALUES ('good', '-inf', '50'), ('moderate', '50', '100'),
             ('unhealthy_sensitive', '100', '150'), ('unhealthy', '150', '200'),
             ('very_unhealthy', '200', '300'), ('hazardous', '300', 'inf')) t(aqi_class, low, high)
