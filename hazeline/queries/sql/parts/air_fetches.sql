-- Fetched air rows, with NaN and infinities as null.
SELECT location_id, datetime, fetched_at,
       if(isfinite(COLUMNS(* EXCLUDE (location_id, datetime, fetched_at))),
          COLUMNS(* EXCLUDE (location_id, datetime, fetched_at)), NULL)
FROM air_readings
