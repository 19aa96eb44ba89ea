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
), timed AS (
    SELECT attempt_id, session_id, state, received_at, response_id,
           received_at <= started_at + to_seconds(coalesce(connect_timeout, 300)) AS in_time,
           floor((epoch_us(received_at) - epoch_us(started_at)) / 1000)::BIGINT AS wait_ms
    FROM polls JOIN connect_attempts USING (attempt_id)
), deciding AS (
    SELECT * FROM timed
    WHERE in_time AND state IN ('idle', 'dead', 'error', 'killed', 'shutting_down')
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY received_at, response_id) = 1
)
SELECT attempt_id,
       CASE WHEN state = 'idle' THEN 'connected'
            WHEN state IS NOT NULL THEN 'failed'
            WHEN attempt_id NOT IN (SELECT attempt_id FROM timed) THEN 'no_session'
            WHEN attempt_id IN (SELECT attempt_id FROM timed WHERE NOT in_time) THEN 'timed_out'
            ELSE 'undecided' END AS outcome,
       session_id, state, wait_ms
FROM connect_attempts LEFT JOIN deciding USING (attempt_id)
