SELECT user_id, score, (score::BIGINT % 5 + 5) % 5 AS bucket FROM scores
