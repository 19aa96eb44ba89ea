SELECT fact_id, group_key, measure FROM daily_facts WHERE measure > 500
