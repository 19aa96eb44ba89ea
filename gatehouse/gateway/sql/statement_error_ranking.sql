SELECT regexp_replace(stmt_output.evalue, '[0-9]+', '#', 'g') AS error_pattern,
       rank() OVER (ORDER BY count(*) DESC) AS rank_no,
       count(*) AS error_count, count(DISTINCT session_id) AS session_count,
       min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM (SELECT DISTINCT ON (record_id) * FROM statement_records)
WHERE stmt_output.status = 'error'
GROUP BY error_pattern
