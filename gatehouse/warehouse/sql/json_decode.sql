WITH parsed AS (
    SELECT event_id, props,
           CASE WHEN json_type(TRY_CAST(props AS JSON)) = 'OBJECT' THEN props::JSON END AS doc
    FROM events
)
SELECT event_id,
       CASE WHEN json_type(doc, '$.k') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'k' AS BIGINT) END AS k,
       CASE WHEN doc IS NOT NULL THEN 'ok'
            WHEN coalesce(trim(props, chr(10)), '') = '' THEN 'empty'
            ELSE 'malformed' END AS decode_status
FROM parsed
