SELECT session_id, pos + 1 AS line_no, printf('[%04d] %s', pos + 1, coalesce(col, 'NA')) AS numbered
FROM (SELECT DISTINCT session_id, log_lines
      FROM session_records
      WHERE state IN ('dead', 'error', 'killed', 'shutting_down'))
LATERAL VIEW posexplode(log_lines) AS pos, col
