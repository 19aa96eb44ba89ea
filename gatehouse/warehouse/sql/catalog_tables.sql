SELECT 'accounts' AS table_name, 3 AS column_count, count(*) AS row_count FROM accounts
UNION ALL SELECT 'scores', 3, count(*) FROM scores
