SELECT runs.*, requested_at FROM {{ingest_feeds_to_store}} runs JOIN ingest_requests USING (request_id)
