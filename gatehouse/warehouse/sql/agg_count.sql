SELECT team, count(*) AS account_count FROM accounts GROUP BY team
