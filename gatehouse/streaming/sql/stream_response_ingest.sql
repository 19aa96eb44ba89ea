WITH responses AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM gateway_responses)
)
SELECT response_id, attempt_id, received_at,
       CASE WHEN contains(url_path, '#') THEN 'other'
            ELSE CASE [http_method, regexp_replace(url_path, '\d{1,18}', '#', 'g')]
                 WHEN ['GET', '/sessions'] THEN 'list_sessions'
                 WHEN ['POST', '/sessions'] THEN 'create_session'
                 WHEN ['GET', '/sessions/#'] THEN 'get_session'
                 WHEN ['DELETE', '/sessions/#'] THEN 'delete_session'
                 WHEN ['POST', '/sessions/#/statements'] THEN 'post_statement'
                 WHEN ['GET', '/sessions/#/statements/#'] THEN 'get_statement'
                 ELSE 'other' END END AS request_kind,
       CASE WHEN request_kind <> 'other' THEN TRY_CAST(split_part(url_path, '/', 3) AS BIGINT) END
           AS session_id,
       CASE WHEN doc IS NOT NULL THEN 'ok'
            WHEN coalesce(trim(body, chr(10)), '') = '' THEN 'empty'
            ELSE 'malformed' END AS decode_status,
       CASE json_type(doc, '$.state') WHEN 'VARCHAR' THEN doc ->> '$.state' END AS state
FROM responses
