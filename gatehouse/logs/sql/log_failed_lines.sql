SELECT session_id, line_no, printf('[%04d] %s', line_no, coalesce(line_text, 'NA')) AS numbered
FROM (SELECT session_id, generate_subscripts(log_lines, 1)::INTEGER AS line_no,
             unnest(log_lines) AS line_text
      FROM (SELECT DISTINCT ON (session_id) * FROM session_records)
      WHERE state IN ('dead', 'error', 'killed', 'shutting_down'))
