-- The table `predictions` with y_pred clipped, its errors and both classes.
SELECT clipped.*, y_pred - y_true AS error, abs(y_pred - y_true) AS abs_error,
       t.aqi_class AS true_class, p.aqi_class AS pred_class
FROM (SELECT * REPLACE (least(greatest(y_pred, 0), 500) AS y_pred) FROM predictions) clipped
JOIN {{parts/classes}} t ON y_true > t.low AND y_true <= t.high
JOIN {{parts/classes}} p ON y_pred > p.low AND y_pred <= p.high
