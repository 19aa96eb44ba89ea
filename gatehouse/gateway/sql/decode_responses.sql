WITH responses AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM gateway_responses)
)
SELECT response_id,
       CASE WHEN doc IS NOT NULL THEN 'ok'
            WHEN coalesce(trim(body, chr(10)), '') = '' THEN 'empty'
            ELSE 'malformed' END AS decode_status,
       CASE WHEN json_type(doc, '$.id') LIKE '%INT' THEN TRY_CAST(doc ->> 'id' AS BIGINT) END
           AS body_id,
       CASE json_type(doc, '$.state') WHEN 'VARCHAR' THEN doc ->> '$.state' END AS state,
       CASE json_type(doc, '$.kind') WHEN 'VARCHAR' THEN doc ->> '$.kind' END AS kind,
       CASE json_type(doc, '$.appId') WHEN 'VARCHAR' THEN doc ->> '$.appId' END AS app_id,
       CASE json_type(doc, '$.msg') WHEN 'VARCHAR' THEN doc ->> '$.msg' END AS message,
       CASE json_type(doc, '$.output.status') WHEN 'VARCHAR' THEN doc ->> '$.output.status' END
           AS output_status,
       CASE json_type(doc, '$.log') WHEN 'ARRAY' THEN json_array_length(doc, '$.log')::INTEGER END
           AS log_count
FROM responses
