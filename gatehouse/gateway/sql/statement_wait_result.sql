WITH responses AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM gateway_responses)
), answers AS (
    SELECT received_at, response_id, http_method = 'POST' AS is_submission,
           TRY_CAST(split_part(url_path, '/', 3) AS BIGINT) AS session_id,
           TRY_CAST(CASE WHEN NOT is_submission THEN split_part(url_path, '/', 5)
                         ELSE doc ->> 'id' END AS BIGINT) AS statement_no,
           CASE json_type(doc, '$.state') WHEN 'VARCHAR' THEN doc ->> '$.state' END AS state,
           CASE json_type(doc, '$.output.status') WHEN 'VARCHAR' THEN doc ->> '$.output.status' END
               AS output_status,
           coalesce(state IN ('running', 'waiting') OR state = 'available'
                    AND coalesce(json_type(doc, '$.output'), 'NULL') = 'NULL', false) AS is_pending
    FROM responses
    WHERE http_method = 'GET'
          AND regexp_full_match(url_path, '/sessions/\d{1,18}/statements/\d{1,18}')
       OR http_method = 'POST' AND regexp_full_match(url_path, '/sessions/\d{1,18}/statements')
          AND json_type(doc, '$.id') LIKE '%INT' AND regexp_full_match(doc ->> 'id', '\d{1,18}')
), starts AS (
    SELECT * FROM answers
    WHERE is_submission
    QUALIFY row_number() OVER (
        PARTITION BY session_id, statement_no ORDER BY received_at, response_id) = 1
), followed AS (
    SELECT a.*, epoch_us(a.received_at) - epoch_us(s.received_at) AS waited,
           row_number() OVER (PARTITION BY session_id, statement_no
                              ORDER BY a.received_at, a.response_id) AS place
    FROM answers a JOIN starts s USING (session_id, statement_no)
    WHERE a.response_id = s.response_id
       OR NOT a.is_submission AND (a.received_at, a.response_id) > (s.received_at, s.response_id)
), decided AS (
    SELECT session_id, statement_no, count(*) AS all_answers,
           min(struct_pack(place, waited, is_pending, state, output_status))
               FILTER (NOT is_pending OR waited >= 1800000000) AS answer
    FROM followed
    GROUP BY session_id, statement_no
)
SELECT session_id, statement_no,
       CASE WHEN answer IS NULL THEN 'pending'
            WHEN answer.is_pending THEN 'timed_out'
            WHEN answer.state IS DISTINCT FROM 'available' THEN 'bad_state'
            WHEN answer.output_status = 'error' THEN 'error'
            ELSE 'ok' END AS outcome,
       coalesce(answer.place, all_answers) AS answer_count,
       answer.waited // 1000 AS wait_ms
FROM decided
