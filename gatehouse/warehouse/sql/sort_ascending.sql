SELECT user_id, score FROM scores ORDER BY score NULLS FIRST
