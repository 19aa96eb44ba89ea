SELECT *
FROM (SELECT session_id, generate_subscripts(log_lines, 1)::INTEGER AS line_no,
             unnest(log_lines) AS line_text
      FROM (SELECT DISTINCT ON (session_id) * FROM session_records))
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY line_no DESC) <= 50
