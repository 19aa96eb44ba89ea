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
SELECT session_id, received_at AS failed_at, state, account_id,
       CASE json_type(doc, '$.log') WHEN 'ARRAY' THEN
           [line FOR line IN doc ->> '$.log[*]' IF line LIKE 'Exception%' OR line LIKE 'Error%'][1]
       END AS error_line
FROM polls
WHERE state IN ('dead', 'error', 'killed', 'shutting_down')
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at, response_id) = 1
