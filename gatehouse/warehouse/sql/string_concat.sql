SELECT account_id, team, team || '/user_' || account_id AS label FROM accounts
