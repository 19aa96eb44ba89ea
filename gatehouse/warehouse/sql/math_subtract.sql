SELECT user_id, score, score::BIGINT - 50 AS margin FROM scores
