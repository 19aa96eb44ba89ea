SELECT fact_date, group_key, count(*) AS total, avg(measure) AS mean_value,
       max(loaded_at) AS last_loaded_at
FROM daily_facts
GROUP BY fact_date, group_key
