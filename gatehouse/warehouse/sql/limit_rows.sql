SELECT attempt_id, started_at FROM connect_attempts ORDER BY started_at DESC, attempt_id LIMIT 5
