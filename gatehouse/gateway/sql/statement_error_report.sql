SELECT record_id, session_id, statement_no, stmt_output IS NOT NULL AS has_output,
       stmt_output.evalue AS error_text,
       CASE WHEN stmt_output.traceback IS NOT NULL
            THEN coalesce(array_to_string(stmt_output.traceback, chr(10)), '') END AS traceback_text
FROM (SELECT DISTINCT ON (record_id) * FROM statement_records)
WHERE state = 'error'
