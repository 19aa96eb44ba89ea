SELECT *
FROM (SELECT session_id, generate_subscripts(log_lines, 1)::INTEGER AS line_no, state,
             unnest(log_lines) AS line_text
      FROM (SELECT DISTINCT ON (session_id) * FROM session_records))
WHERE line_text LIKE 'Exception%' OR line_text LIKE 'Error%'
