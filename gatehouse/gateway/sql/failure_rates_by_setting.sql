SELECT CASE WHEN coalesce(jar_path, '') = '' THEN 'none'
            WHEN jar_path ILIKE 'hdfs://%' THEN 'hdfs'
            WHEN jar_path ILIKE 'file://%' THEN 'file'
            WHEN jar_path ILIKE 'http://%' OR jar_path ILIKE 'https://%' THEN 'web'
            ELSE 'other' END AS jar_source,
       q.queue_name IS NOT NULL AS queue_known,
       count(DISTINCT attempt_id) AS attempt_count,
       count(session_id) AS session_count,
       count(*) FILTER (state IN ('dead', 'error', 'killed', 'shutting_down')) AS failed_count,
       failed_count / nullif(session_count, 0) AS failed_share
FROM connect_attempts a
LEFT JOIN (SELECT DISTINCT ON (session_id) * FROM session_records) USING (attempt_id)
LEFT JOIN cluster_queues q ON q.queue_name = coalesce(a.queue_name, 'default')
GROUP BY jar_source, queue_known
