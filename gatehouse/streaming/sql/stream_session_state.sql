WITH responses AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM gateway_responses)
), polls AS (
    SELECT *,
           TRY_CAST(split_part(url_path, '/', 3) AS BIGINT) AS session_id,
           CASE json_type(doc, '$.state') WHEN 'VARCHAR' THEN doc ->> '$.state' END AS state
    FROM responses
    WHERE http_method = 'GET' AND regexp_full_match(url_path, '/sessions/\d{1,18}')
      AND json_type(doc, '$.id') LIKE '%INT' AND TRY_CAST(doc ->> 'id' AS BIGINT) = session_id
      AND state IS NOT NULL
)
SELECT session_id, state,
       CASE json_type(doc, '$.appId') WHEN 'VARCHAR' THEN doc ->> '$.appId' END AS app_id,
       received_at AS polled_at,
       '/sessions/' || session_id IN (
           SELECT url_path FROM responses WHERE http_method = 'DELETE' AND http_status = 200)
           AS is_disconnected
FROM polls
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC, response_id DESC) = 1
