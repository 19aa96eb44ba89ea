SELECT user_id, score, team FROM scores LEFT JOIN accounts ON user_id = account_id
