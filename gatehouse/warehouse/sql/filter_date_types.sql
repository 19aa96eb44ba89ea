SELECT 'fact_date' AS column_name,
       count(*) FILTER (fact_date >= DATE '2024-01-01') AS kept,
       count(*) FILTER (fact_date < DATE '2024-01-01') AS earlier,
       count(*) FILTER (fact_date IS NULL) AS undated
FROM daily_facts
UNION ALL
SELECT 'loaded_at',
       count(*) FILTER (loaded_at >= TIMESTAMP '2024-01-01'),
       count(*) FILTER (loaded_at < TIMESTAMP '2024-01-01'),
       count(*) FILTER (loaded_at IS NULL)
FROM daily_facts
UNION ALL
SELECT 'scored_on',
       count(*) FILTER (scored >= DATE '2024-01-01'),
       count(*) FILTER (scored < DATE '2024-01-01'),
       count(*) FILTER (scored IS NULL)
FROM (SELECT CASE WHEN regexp_full_match(scored_on, '\d{4}-\d\d-\d\d')
                  THEN TRY_CAST(scored_on AS DATE) END AS scored
      FROM scores)
