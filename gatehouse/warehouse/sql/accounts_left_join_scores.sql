SELECT account_id, user_name, score FROM accounts LEFT JOIN scores ON account_id = user_id
