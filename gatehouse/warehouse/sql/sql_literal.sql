SELECT 'ready' AS message, count(*) AS fact_rows FROM daily_facts
