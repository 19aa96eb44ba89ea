SELECT account_id, date_trunc('month', fact_date)::DATE AS fact_month,
       count(*) AS row_count, sum(units)::BIGINT AS units_sum
FROM daily_facts
GROUP BY account_id, fact_month
