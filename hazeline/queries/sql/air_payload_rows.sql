SELECT * EXCLUDE (request_id, fetched_at) FROM {{parts/air_entries}}
