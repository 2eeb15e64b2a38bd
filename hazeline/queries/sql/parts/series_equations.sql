-- The winning series models, with one list of weights per signal over: 1, past values, past errors.
SELECT *, len(intercept) AS k,
       [[intercept[i]] || flatten([matrix[(i - 1) * len(intercept) + 1 : i * len(intercept)] FOR matrix IN ar || ma])
        FOR i IN generate_series(1, len(intercept))] AS weights
FROM series_models SEMI JOIN {{parts/any_winners}} USING (location_id, model_name)
