SELECT account_id,
       json_merge_patch('{}', json_object('user', user_name, 'team', team))::VARCHAR AS body
FROM accounts
