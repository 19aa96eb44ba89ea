SELECT account_id, count(*) AS total
FROM daily_facts
GROUP BY account_id
ORDER BY total DESC, account_id NULLS FIRST
