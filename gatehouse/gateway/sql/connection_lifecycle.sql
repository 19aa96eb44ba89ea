WITH responses AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM gateway_responses)
), decoded AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.id') LIKE '%INT' THEN TRY_CAST(doc ->> 'id' AS BIGINT) END
               AS id,
           CASE json_type(doc, '$.state') WHEN 'VARCHAR' THEN doc ->> '$.state' END AS state
    FROM responses
), created AS (
    SELECT attempt_id, first(id ORDER BY received_at, response_id) AS session_id,
           '/sessions/' || session_id AS path
    FROM decoded
    WHERE http_method = 'POST' AND url_path = '/sessions'
      AND id IS NOT NULL AND state IS NOT NULL AND (doc ->> 'kind') = 'spark'
    GROUP BY attempt_id
)
SELECT attempt_id, count(response_id) AS response_count,
       coalesce(user_name <> '' AND master_url <> '' AND jar_path <> '', false) AS settings_ok,
       session_id,
       count(*) FILTER (http_method = 'GET' AND url_path = path AND id = session_id
                        AND state = 'idle') > 0 AS became_idle,
       count(id) FILTER (http_method = 'POST' AND url_path = path || '/statements')
           AS statement_count,
       count(*) FILTER (http_method = 'DELETE' AND url_path = path AND http_status = 200) > 0
           AS is_disconnected
FROM connect_attempts LEFT JOIN created USING (attempt_id) LEFT JOIN decoded USING (attempt_id)
GROUP BY attempt_id, settings_ok, session_id
