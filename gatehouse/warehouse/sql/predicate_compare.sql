SELECT user_id, score, score = 50 AS eq, score <= 50 AS le, score > 50 AS gt, score >= 50 AS ge
FROM scores
