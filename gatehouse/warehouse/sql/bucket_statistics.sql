SELECT (units::BIGINT % 5 + 5) % 5 AS category,
       count(*) AS row_count,
       sum(units::BIGINT * 2)::BIGINT AS sum_value,
       avg(units::BIGINT * 2) AS avg_value,
       min(units::BIGINT * 2) AS min_value,
       max(units::BIGINT * 2) AS max_value
FROM daily_facts
GROUP BY category
ORDER BY category NULLS FIRST
