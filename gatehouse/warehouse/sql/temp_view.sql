SELECT best_score, count(*) AS user_count
FROM (SELECT max(score) AS best_score FROM scores GROUP BY user_id)
GROUP BY best_score
