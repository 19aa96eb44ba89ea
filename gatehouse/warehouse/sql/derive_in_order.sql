SELECT user_id AS account_id, centred AS score, 2 * centred AS doubled, abs(2 * centred) AS distance
FROM (SELECT user_id, score::BIGINT - 50 AS centred FROM scores)
