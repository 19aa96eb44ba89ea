SELECT group_key, count(*) AS total, avg(measure) AS mean_value
FROM daily_facts
WHERE fact_date >= DATE '2024-01-01'
GROUP BY group_key
ORDER BY total DESC
