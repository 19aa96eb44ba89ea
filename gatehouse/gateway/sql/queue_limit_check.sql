WITH filled AS (
    SELECT attempt_id, coalesce(queue_name, 'default') AS queue_name,
           coalesce(num_executors, 2)::BIGINT AS executors, coalesce(executor_cores, 2) AS cores,
           [CASE WHEN regexp_full_match(m, '\d{1,6}[MmGg]')
                 THEN m[:-2]::BIGINT * CASE WHEN m ILIKE '%g' THEN 1024 ELSE 1 END END
            FOR m IN [coalesce(driver_memory, '4G'), coalesce(executor_memory, '4G')]] AS mb,
           list_count(mb) = 2 AND executors > 0 AND cores > 0 AS usable
    FROM connect_attempts
)
SELECT attempt_id, f.queue_name,
       CASE WHEN usable THEN executors * cores END AS total_cores,
       CASE WHEN usable THEN mb[1] + executors * mb[2] END AS total_memory_mb,
       CASE WHEN NOT usable THEN 'bad_size'
            WHEN q.queue_name IS NULL THEN 'unknown_queue'
            WHEN total_cores > max_cores THEN 'too_many_cores'
            WHEN total_memory_mb > 1024::BIGINT * max_memory_gb THEN 'too_much_memory'
            ELSE 'fits' END AS verdict
FROM filled f LEFT JOIN cluster_queues q ON q.queue_name = f.queue_name
