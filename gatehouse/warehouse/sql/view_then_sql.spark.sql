SELECT 'item_' || user_id AS label, score::BIGINT * 10 AS scaled_value
FROM scores
WHERE score::BIGINT * 10 > 500
