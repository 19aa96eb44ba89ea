SELECT session_id, pos + 1 AS line_no, line_text
FROM (SELECT DISTINCT session_id, log_lines FROM session_records)
LATERAL VIEW posexplode(log_lines) AS pos, line_text
WHERE pos >= size(log_lines) - 50
