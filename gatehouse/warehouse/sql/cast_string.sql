SELECT fact_id, fact_id::VARCHAR AS id_text FROM daily_facts
