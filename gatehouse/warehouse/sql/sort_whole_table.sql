SELECT row_number() OVER (
           ORDER BY group_key NULLS FIRST, measure DESC NULLS LAST, fact_id, revision) AS sort_no,
       group_key, measure, fact_id, revision
FROM daily_facts
