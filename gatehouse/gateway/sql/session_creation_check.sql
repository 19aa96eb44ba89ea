WITH responses AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM gateway_responses)
)
SELECT response_id, attempt_id,
       CASE WHEN json_type(doc, '$.id') LIKE '%INT' THEN TRY_CAST(doc ->> 'id' AS BIGINT) END
           AS session_id,
       CASE json_type(doc, '$.state') WHEN 'VARCHAR' THEN doc ->> '$.state' END AS state,
       CASE json_type(doc, '$.kind') WHEN 'VARCHAR' THEN doc ->> '$.kind' END AS kind,
       CASE WHEN session_id IS NULL THEN 'no_id'
            WHEN state IS NULL THEN 'no_state'
            WHEN kind IS DISTINCT FROM 'spark' THEN 'wrong_kind'
            ELSE 'created' END AS verdict
FROM responses
WHERE http_method = 'POST' AND url_path = '/sessions'
