SELECT fact_id, units FROM daily_facts WHERE units <= 20
