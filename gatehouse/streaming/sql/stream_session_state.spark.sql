-- Unlike the job, this trusts each member to have its usual type.
WITH answers AS (
    SELECT *, try_cast(substr(url_path, 11) AS BIGINT) AS session_id,
           try_cast(try_parse_json(body) AS STRUCT<id BIGINT, state STRING, appId STRING>) AS answer
    FROM gateway_responses
    WHERE url_path RLIKE r'\A/sessions/\d{1,18}\z'
), sessions AS (
    SELECT session_id,
           count_if(http_method = 'DELETE' AND http_status = 200) > 0 AS is_disconnected,
           max(struct(received_at, response_id, answer.*)) FILTER (
               WHERE http_method = 'GET' AND answer.id = session_id AND answer.state IS NOT NULL
           ) AS poll
    FROM answers
    GROUP BY session_id
)
SELECT session_id, poll.state, poll.appId AS app_id, poll.received_at AS polled_at, is_disconnected
FROM sessions
WHERE poll IS NOT NULL
