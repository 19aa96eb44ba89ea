WITH responses AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM gateway_responses)
)
SELECT response_id, TRY_CAST(split_part(url_path, '/', 3) AS BIGINT) AS session_id, attempt_id,
       http_status,
       CASE WHEN json_type(doc, '$.id') LIKE '%INT' THEN TRY_CAST(doc ->> 'id' AS BIGINT) END
           AS statement_no,
       CASE json_type(doc, '$.state') WHEN 'VARCHAR' THEN doc ->> '$.state' END AS state,
       CASE json_type(doc, '$.msg') WHEN 'VARCHAR' THEN doc ->> '$.msg' END AS message,
       CASE WHEN statement_no IS NULL THEN 'refused' ELSE 'accepted' END AS verdict
FROM responses
WHERE http_method = 'POST' AND regexp_full_match(url_path, '/sessions/\d{1,18}/statements')
