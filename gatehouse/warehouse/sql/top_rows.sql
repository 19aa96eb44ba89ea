SELECT (row_number() OVER (ORDER BY measure DESC, fact_id, revision))::INTEGER AS rank_no, *
FROM (SELECT DISTINCT fact_id, revision, fact_date, group_key, measure
      FROM daily_facts WHERE measure IS NOT NULL)
QUALIFY rank_no <= 10
