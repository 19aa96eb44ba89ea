SELECT user_id, score, abs(score::BIGINT - 50) AS distance FROM scores
