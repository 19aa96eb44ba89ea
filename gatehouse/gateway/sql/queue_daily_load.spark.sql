WITH holders AS (
    SELECT coalesce(queue_name, 'default') AS queue_name, created_at, seen_at,
           coalesce(num_executors, 2)::BIGINT * coalesce(executor_cores, 2) AS cores,
           explode(sequence(date(created_at), date(seen_at - INTERVAL 1 MICROSECOND))) AS load_date
    FROM (SELECT DISTINCT session_id, attempt_id, created_at, seen_at
          FROM session_records WHERE app_id IS NOT NULL AND seen_at > created_at)
    JOIN connect_attempts USING (attempt_id)
    WHERE coalesce(num_executors, 2) > 0 AND coalesce(executor_cores, 2) > 0
), changes AS (
    SELECT queue_name, load_date,
           stack(2, greatest(created_at, load_date::TIMESTAMP_NTZ), cores,
                    least(seen_at, (load_date + 1)::TIMESTAMP_NTZ), -cores) AS (instant, change)
    FROM holders
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY queue_name, load_date ORDER BY instant) AS held,
           timestampdiff(MICROSECOND, load_date::TIMESTAMP_NTZ, instant) AS micros
    FROM changes
)
SELECT queue_name, load_date, count_if(change > 0) AS session_count,
       sum(-change * micros) / 3.6e9 AS core_hours, max(held) AS peak_cores
FROM levels
GROUP BY queue_name, load_date
