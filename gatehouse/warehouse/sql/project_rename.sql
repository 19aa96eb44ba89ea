SELECT account_id AS user_id, user_name, team FROM accounts
