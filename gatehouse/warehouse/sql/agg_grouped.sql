SELECT fact_date, revision > 1 AS is_correction, count(*) AS total, avg(measure) AS mean_value
FROM daily_facts
GROUP BY fact_date, is_correction
