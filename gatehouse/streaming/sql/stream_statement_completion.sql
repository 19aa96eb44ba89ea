WITH responses AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM gateway_responses)
), answers AS (
    SELECT received_at, response_id, http_method = 'POST' AS is_submission,
           TRY_CAST(split_part(url_path, '/', 3) AS BIGINT) AS session_id,
           TRY_CAST(CASE WHEN NOT is_submission THEN split_part(url_path, '/', 5)
                         ELSE doc ->> 'id' END AS BIGINT) AS statement_no,
           CASE json_type(doc, '$.state') WHEN 'VARCHAR' THEN doc ->> '$.state' END AS state,
           CASE json_type(doc, '$.output.status') WHEN 'VARCHAR' THEN doc ->> '$.output.status' END
               AS output_status,
           coalesce(state IN ('running', 'waiting') OR state = 'available'
                    AND coalesce(json_type(doc, '$.output'), 'NULL') = 'NULL', false) AS is_pending
    FROM responses
    WHERE http_method = 'GET'
          AND regexp_full_match(url_path, '/sessions/\d{1,18}/statements/\d{1,18}')
       OR http_method = 'POST' AND regexp_full_match(url_path, '/sessions/\d{1,18}/statements')
          AND json_type(doc, '$.id') LIKE '%INT' AND regexp_full_match(doc ->> 'id', '\d{1,18}')
), submitted AS (
    SELECT session_id, statement_no, min(received_at) AS submitted_at
    FROM answers
    WHERE is_submission
    GROUP BY session_id, statement_no
)
SELECT s.*, a.received_at AS finished_at, a.state AS final_state, a.output_status
FROM submitted s
LEFT JOIN answers a
       ON a.session_id = s.session_id AND a.statement_no = s.statement_no
      AND a.state IS NOT NULL AND NOT a.is_pending
      AND a.received_at BETWEEN submitted_at AND submitted_at + INTERVAL 1800 SECOND
QUALIFY row_number() OVER (
    PARTITION BY s.session_id, s.statement_no ORDER BY a.received_at, a.response_id) = 1
