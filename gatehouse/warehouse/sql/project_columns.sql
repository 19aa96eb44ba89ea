SELECT group_key, fact_id FROM daily_facts
