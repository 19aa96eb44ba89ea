WITH numbers AS (
    SELECT fact_id::DOUBLE AS fact_id, revision::DOUBLE AS revision, measure,
           units::DOUBLE AS units, account_id::DOUBLE AS account_id
    FROM daily_facts
), others AS (
    SELECT fact_date::VARCHAR AS fact_date, group_key, extra, loaded_at::VARCHAR AS loaded_at
    FROM daily_facts
), figures AS (
    SELECT column_name, count(cell) AS filled, count(DISTINCT cell) AS different,
           min(cell) AS min_value, max(cell) AS max_value, avg(cell) AS mean_value
    FROM (UNPIVOT numbers ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY column_name
    UNION ALL
    SELECT column_name, count(cell), count(DISTINCT cell), NULL, NULL, NULL
    FROM (UNPIVOT others ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY column_name
)
SELECT column_name, row_count, row_count - coalesce(filled, 0) AS null_count,
       coalesce(different, 0) AS distinct_count, min_value, max_value, mean_value
FROM (DESCRIBE daily_facts) LEFT JOIN figures USING (column_name),
     (SELECT count(*) AS row_count FROM daily_facts)
