SELECT * FROM daily_facts
