WITH failed AS (
    SELECT DISTINCT ON (session_id) * FROM session_records
    WHERE state IN ('dead', 'error', 'killed', 'shutting_down')
), markers(precedence, cause, marker) AS (
    VALUES (1, 'proxy_user', 'impersonate'), (1, 'proxy_user', 'permission denied'),
           (2, 'missing_jar', 'failed to download'), (2, 'missing_jar', 'classnotfoundexception'),
           (2, 'missing_jar', 'jar not found'), (3, 'wrong_queue', 'unknown queue'),
           (4, 'resources', 'insufficient resources')
), found AS (
    SELECT session_id, cause, evidence_no, evidence
    FROM (SELECT session_id, generate_subscripts(log_lines, 1)::INTEGER AS evidence_no,
                 unnest(log_lines) AS evidence
          FROM failed)
    JOIN markers ON contains(lower(evidence), marker)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY precedence, evidence_no) = 1
)
SELECT session_id,
       coalesce(found.cause, CASE WHEN len(log_lines) > 0 THEN 'unknown' ELSE 'no_log' END)
           AS cause,
       evidence_no, evidence, jar_path, queue_name
FROM failed LEFT JOIN found USING (session_id) LEFT JOIN connect_attempts USING (attempt_id)
