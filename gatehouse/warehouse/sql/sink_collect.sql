SELECT fact_date, count(*) AS total FROM daily_facts GROUP BY fact_date
