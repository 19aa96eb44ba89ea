SELECT group_key, sum(units)::BIGINT AS units_sum FROM daily_facts GROUP BY group_key
