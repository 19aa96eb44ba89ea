SELECT user_id, avg(score) AS mean_score FROM scores GROUP BY user_id
