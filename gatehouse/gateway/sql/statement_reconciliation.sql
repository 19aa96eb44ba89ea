WITH responses AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM gateway_responses
), answers AS (
    SELECT TRY_CAST(split_part(url_path, '/', 3) AS BIGINT) AS session_id,
           TRY_CAST(doc ->> 'id' AS BIGINT) AS statement_no, doc ->> 'state' AS client_state,
           CASE json_type(doc, '$.output.status') WHEN 'VARCHAR' THEN doc ->> '$.output.status' END
               AS client_status
    FROM responses
    WHERE json_type(doc, '$.id') LIKE '%INT' AND regexp_full_match(doc ->> 'id', '\d{1,18}')
      AND json_type(doc, '$.state') = 'VARCHAR'
      AND (http_method = 'POST' AND regexp_full_match(url_path, '/sessions/\d{1,18}/statements')
           OR http_method = 'GET'
              AND regexp_full_match(url_path, '/sessions/\d{1,18}/statements/\d{1,18}')
              AND TRY_CAST(split_part(url_path, '/', 5) AS BIGINT) = statement_no)
    QUALIFY row_number() OVER (
        PARTITION BY session_id, statement_no ORDER BY received_at DESC, response_id DESC) = 1
), records AS (
    SELECT session_id, statement_no, record_id, state AS server_state,
           stmt_output.status AS server_status
    FROM statement_records
    WHERE statement_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, statement_no ORDER BY record_id DESC) = 1
)
SELECT session_id, statement_no, server_state, server_status, client_state, client_status,
       CASE WHEN record_id IS NULL THEN 'not_archived'
            WHEN client_state IS NULL THEN 'never_answered'
            WHEN server_state = client_state AND server_status IS NOT DISTINCT FROM client_status
            THEN 'agreed'
            WHEN server_status IS NOT NULL AND client_status IS NULL THEN 'result_lost'
            ELSE 'differs' END AS verdict
FROM records FULL JOIN answers USING (session_id, statement_no)
