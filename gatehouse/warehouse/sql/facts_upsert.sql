SELECT * FROM daily_facts
QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY revision DESC) = 1
