SELECT entries.* EXCLUDE (fetched_at), used_fallback
FROM {{parts/air_entries}} entries JOIN {{parts/answers}} USING (response_id)
