SELECT user_id, score, score::BIGINT * score AS squared, score::BIGINT * 10 AS tenfold FROM scores
