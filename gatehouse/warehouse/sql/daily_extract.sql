SELECT * FROM daily_facts WHERE fact_date >= DATE '2024-01-01'
