-- The distinct logged predictions whose values are finite, with their errors.
WITH predictions AS (
    SELECT DISTINCT * FROM logged_predictions WHERE isfinite(y_true) AND isfinite(y_pred)
)
SELECT * FROM {{parts/errors}}
