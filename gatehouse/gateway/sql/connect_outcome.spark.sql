-- Unlike the job, this trusts each member to have its usual type.
WITH polls AS (
    SELECT attempt_id, received_at, response_id, try_cast(substr(url_path, 11) AS BIGINT) AS asked,
           try_cast(try_parse_json(body) AS STRUCT<id BIGINT, state STRING>) AS answer
    FROM gateway_responses
    WHERE http_method = 'GET' AND url_path RLIKE r'\A/sessions/\d{1,18}\z'
), timed AS (
    SELECT a.attempt_id, answer, struct(received_at, response_id) AS place,
           received_at <= timestampadd(SECOND, coalesce(connect_timeout, 300), started_at)
               AS in_time,
           floor(timestampdiff(MICROSECOND, started_at, received_at) / 1000) AS wait_ms
    FROM connect_attempts a
    LEFT JOIN polls p
        ON p.attempt_id = a.attempt_id AND answer.id = asked AND answer.state IS NOT NULL
), decided AS (
    SELECT attempt_id, bool_and(in_time) AS all_in_time,
           min_by(struct(answer.*, wait_ms), place) FILTER (
               WHERE in_time
                 AND answer.state IN ('idle', 'dead', 'error', 'killed', 'shutting_down')
           ) AS poll
    FROM timed
    GROUP BY attempt_id
)
SELECT attempt_id,
       CASE WHEN poll.state = 'idle' THEN 'connected'
            WHEN poll IS NOT NULL THEN 'failed'
            WHEN all_in_time IS NULL THEN 'no_session'
            WHEN all_in_time THEN 'undecided'
            ELSE 'timed_out' END AS outcome,
       poll.id AS session_id, poll.state, poll.wait_ms
FROM decided
