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
), placed AS (
    SELECT session_id, state, received_at,
           row_number() OVER (PARTITION BY session_id ORDER BY received_at, response_id) AS place,
           row_number() OVER (PARTITION BY session_id, state ORDER BY received_at, response_id)
               AS place_in_state
    FROM polls
), periods AS (
    SELECT session_id, state, min(place) AS opening, count(*) AS poll_count,
           min(received_at) AS began_at
    FROM placed
    GROUP BY session_id, state, place - place_in_state
)
SELECT session_id, row_number() OVER history AS period_no, state, poll_count, began_at,
       lead(began_at) OVER history AS ended_at
FROM periods
WINDOW history AS (PARTITION BY session_id ORDER BY opening)
