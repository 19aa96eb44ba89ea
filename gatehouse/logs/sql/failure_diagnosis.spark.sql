WITH markers(cause, pattern, precedence) AS (
    VALUES ('proxy_user', '(?i)impersonate|permission denied', 1),
           ('missing_jar', '(?i)failed to download|classnotfoundexception|jar not found', 2),
           ('wrong_queue', '(?i)unknown queue', 3), ('resources', '(?i)insufficient resources', 4)
), failed AS (
    SELECT DISTINCT session_id, attempt_id, log_lines
    FROM session_records
    WHERE state IN ('dead', 'error', 'killed', 'shutting_down')
), found AS (
    SELECT session_id, min(struct(precedence, pos, cause, col)) AS best
    FROM (SELECT session_id, posexplode(log_lines) FROM failed) JOIN markers ON col RLIKE pattern
    GROUP BY session_id
)
SELECT session_id,
       coalesce(best.cause, if(array_size(log_lines) > 0, 'unknown', 'no_log')) AS cause,
       best.pos + 1 AS evidence_no, best.col AS evidence, jar_path, queue_name
FROM failed LEFT JOIN found USING (session_id) LEFT JOIN connect_attempts USING (attempt_id)
