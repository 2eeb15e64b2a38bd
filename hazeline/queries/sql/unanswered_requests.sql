SELECT forecast_id, location_id,
       CASE WHEN status != 'ok' THEN status
            WHEN location_id IN (SELECT location_id FROM {{serving_models}}) THEN 'missing_features'
            ELSE 'no_model' END AS reason
FROM {{forecast_request_check}} ANTI JOIN {{live_forecast}} USING (forecast_id)
