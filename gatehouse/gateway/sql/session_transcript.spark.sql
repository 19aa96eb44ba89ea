WITH entries AS (
    SELECT DISTINCT session_id, submitted_at, record_id,
           explode(map('code', code_text, 'output', CASE
               WHEN statement_no IS NOT NULL AND state = 'available'
                    AND stmt_output.status IS DISTINCT FROM 'error'
               THEN stmt_output.mime_data['text/plain'] END)) AS (entry_kind, entry_text)
    FROM statement_records
)
SELECT session_id,
       row_number() OVER (PARTITION BY session_id ORDER BY submitted_at, record_id, entry_kind)
           AS entry_no,
       record_id, entry_kind, entry_text
FROM entries
WHERE entry_text IS NOT NULL
