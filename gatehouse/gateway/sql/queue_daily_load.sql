WITH holders AS (
    SELECT coalesce(queue_name, 'default') AS queue_name, created_at, seen_at,
           coalesce(num_executors, 2)::BIGINT * coalesce(executor_cores, 2) AS cores,
           unnest(range(created_at::DATE::TIMESTAMP, seen_at, INTERVAL 1 DAY)) AS midnight
    FROM (SELECT DISTINCT ON (session_id) * FROM session_records)
    JOIN connect_attempts USING (attempt_id)
    WHERE app_id IS NOT NULL AND seen_at > created_at
      AND coalesce(num_executors, 2) > 0 AND coalesce(executor_cores, 2) > 0
), pieces AS (
    SELECT queue_name, midnight::DATE AS load_date, cores,
           greatest(created_at, midnight) AS held_from,
           least(seen_at, midnight + INTERVAL 1 DAY) AS held_to
    FROM holders
), levels AS (
    SELECT queue_name, load_date,
           sum(change) OVER (PARTITION BY queue_name, load_date ORDER BY instant) AS held
    FROM (SELECT queue_name, load_date, unnest([held_from, held_to]) AS instant,
                 unnest([cores, -cores]) AS change
          FROM pieces)
), peaks AS (
    SELECT queue_name, load_date, max(held)::BIGINT AS peak_cores FROM levels GROUP BY ALL
)
SELECT queue_name, load_date, count(*) AS session_count,
       sum(cores * ((epoch_us(held_to) - epoch_us(held_from)) / 3.6e9)) AS core_hours, peak_cores
FROM pieces JOIN peaks USING (queue_name, load_date)
GROUP BY queue_name, load_date, peak_cores
