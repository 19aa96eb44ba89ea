WITH responses AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM gateway_responses)
)
SELECT response_id, TRY_CAST(split_part(url_path, '/', 3) AS BIGINT) AS session_id,
       CASE WHEN json_type(doc, '$.id') LIKE '%INT' THEN TRY_CAST(doc ->> 'id' AS BIGINT) END
           AS body_id,
       CASE json_type(doc, '$.state') WHEN 'VARCHAR' THEN doc ->> '$.state' END AS state,
       CASE WHEN state IS NULL THEN 'no_state'
            WHEN body_id IS DISTINCT FROM session_id THEN 'wrong_id'
            WHEN state IN ('dead', 'error', 'killed', 'shutting_down') THEN 'failed'
            ELSE 'accepted' END AS verdict
FROM responses
WHERE http_method = 'GET' AND regexp_full_match(url_path, '/sessions/\d{1,18}')
