SELECT 'browse_people' AS database_name, 'accounts' AS table_name, false AS is_temporary,
       3 AS column_count, count(*) AS row_count
FROM accounts
UNION ALL SELECT 'browse_people', 'scores', false, 3, count(*) FROM scores
UNION ALL SELECT 'browse_facts', 'daily_facts', false, 9, count(*) FROM daily_facts
UNION ALL SELECT 'browse_empty', NULL, NULL, NULL, NULL
UNION ALL SELECT NULL, 'browse_recent', true, 9, count(*) FROM daily_facts
          WHERE fact_date >= DATE '2024-01-01'
