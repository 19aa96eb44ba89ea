WITH activity AS (
    SELECT session_id, count(DISTINCT record_id) AS statements,
           greatest(max(submitted_at), max(completed_at)) AS used_at
    FROM statement_records
    GROUP BY session_id
)
SELECT session_id, owner_name, coalesce(statements, 0) AS statement_count,
       greatest(created_at, used_at) AS last_active_at,
       CASE WHEN seen_at < last_active_at THEN 0
            ELSE (epoch_us(seen_at) - epoch_us(last_active_at)) // 1000000 END AS idle_seconds
FROM (SELECT DISTINCT ON (session_id) * FROM session_records) LEFT JOIN activity USING (session_id)
WHERE state = 'idle'
  AND '/sessions/' || session_id NOT IN (
      SELECT url_path FROM gateway_responses WHERE http_method = 'DELETE' AND http_status = 200)
