WITH old_rows AS (SELECT units FROM daily_facts WHERE loaded_at < TIMESTAMP '2024-01-01'),
     new_rows AS (SELECT units FROM daily_facts WHERE loaded_at >= TIMESTAMP '2024-01-01')
SELECT 1 AS step_no, 'written' AS outcome, count(*) AS row_count, sum(units)::BIGINT AS units_sum
FROM old_rows
UNION ALL SELECT 2, 'refused', count(*), sum(units)::BIGINT FROM old_rows
UNION ALL SELECT 3, 'written', count(*), sum(units)::BIGINT FROM new_rows
UNION ALL SELECT 4, 'written', count(*), sum(units)::BIGINT FROM daily_facts
