SELECT location_id, model_name, position, datetime, recent, errors
FROM {{parts/series_steps}} JOIN series_models USING (model_id)
QUALIFY position = max(position) OVER (PARTITION BY model_id, floor((datetime::DATE - DATE '1970-01-01') / 7))
