SELECT session_id,
       row_number() OVER (PARTITION BY session_id ORDER BY container_no, line_no) AS reading_no,
       app_id, container_no, line_no, line_text
FROM (SELECT DISTINCT ON (session_id) * FROM session_records)
JOIN (SELECT DISTINCT * FROM app_logs) USING (app_id)
WHERE state IN ('dead', 'error', 'killed', 'shutting_down')
