WITH records AS (SELECT DISTINCT ON (record_id) * FROM statement_records),
entries AS (
    SELECT session_id, submitted_at, record_id, 'code' AS entry_kind, code_text AS entry_text
    FROM records
    UNION ALL
    SELECT session_id, submitted_at, record_id, 'output', stmt_output.mime_data['text/plain']
    FROM records
    WHERE statement_no IS NOT NULL AND state = 'available'
      AND stmt_output.status IS DISTINCT FROM 'error'
)
SELECT session_id,
       row_number() OVER (PARTITION BY session_id ORDER BY submitted_at, record_id, entry_kind)
           AS entry_no,
       record_id, entry_kind, entry_text
FROM entries
WHERE entry_text IS NOT NULL
