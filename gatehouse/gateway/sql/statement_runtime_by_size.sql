WITH sized AS (
    SELECT CASE WHEN a.attempt_id IS NULL THEN 'unknown'
                ELSE CASE [coalesce(num_executors, 2), coalesce(executor_cores, 2)]
                     WHEN [1, 2] THEN 'small' WHEN [2, 2] THEN 'standard'
                     WHEN [4, 2] THEN 'medium' WHEN [8, 4] THEN 'large'
                     ELSE 'other' END END AS size_class,
           CASE WHEN completed_at >= submitted_at
                THEN (epoch_us(completed_at) - epoch_us(submitted_at)) / 1e6 END AS run_time
    FROM (SELECT DISTINCT ON (record_id) * FROM statement_records)
    LEFT JOIN (SELECT DISTINCT ON (session_id) * FROM session_records) s USING (session_id)
    LEFT JOIN connect_attempts a ON a.attempt_id = s.attempt_id
)
SELECT size_class, count(*) AS statement_count, count(run_time) AS timed_count,
       count(*) FILTER (run_time > 1800) AS over_timeout_count,
       avg(run_time) AS mean_seconds, max(run_time) AS max_seconds
FROM sized
GROUP BY size_class
