SELECT DISTINCT record_id, session_id,
       CASE WHEN statement_no IS NULL THEN 'rejected'
            WHEN state IN ('running', 'waiting') THEN 'pending'
            WHEN state IS DISTINCT FROM 'available' THEN 'bad_state'
            WHEN stmt_output IS NULL THEN 'pending'
            WHEN stmt_output.status = 'error' THEN 'error'
            ELSE 'ok' END AS outcome,
       CASE outcome WHEN 'bad_state' THEN state
                    WHEN 'error' THEN stmt_output.evalue
                    WHEN 'ok' THEN stmt_output.mime_data['text/plain'] END AS message,
       if(outcome = 'error', concat_ws('', stmt_output.traceback), NULL) AS traceback_text,
       CASE WHEN outcome = 'error' AND stmt_output.evalue IS NULL
            THEN to_json(struct(statement_no, state, stmt_output), map('ignoreNullFields', 'false'))
       END AS record_json
FROM statement_records
