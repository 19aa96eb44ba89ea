SELECT group_key, min(measure) AS lowest FROM daily_facts GROUP BY group_key
