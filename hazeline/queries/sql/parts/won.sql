-- The usable predictions of the winners.
SELECT * FROM {{parts/usable}}
SEMI JOIN {{best_model_per_horizon}} USING (location_id, horizon, model_name)
