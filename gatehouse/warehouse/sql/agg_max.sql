SELECT group_key, max(measure) AS highest FROM daily_facts GROUP BY group_key
