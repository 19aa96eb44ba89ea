SELECT fact_id, revision, group_key, measure,
       count(*) OVER peers AS group_rows,
       avg(measure) OVER peers AS group_mean,
       abs(measure - avg(measure) OVER peers) AS abs_diff
FROM daily_facts
WHERE isfinite(measure)
WINDOW peers AS (PARTITION BY group_key)
QUALIFY abs_diff > 500
