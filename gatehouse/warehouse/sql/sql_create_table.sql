SELECT fact_id, revision, measure FROM daily_facts WHERE revision > 1
