SELECT row_number() OVER () AS id FROM daily_facts
