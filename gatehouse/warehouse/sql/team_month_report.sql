WITH current_facts AS (
    SELECT * FROM daily_facts
    QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY revision DESC) = 1
)
SELECT team, date_trunc('month', fact_date)::DATE AS fact_month,
       count(*) AS fact_count, count(DISTINCT account_id) AS account_count,
       sum(measure) AS measure_sum, avg(measure) AS measure_mean,
       min(measure) AS measure_min, max(measure) AS measure_max
FROM current_facts LEFT JOIN accounts USING (account_id)
WHERE fact_date >= DATE '2024-01-01'
GROUP BY team, fact_month
