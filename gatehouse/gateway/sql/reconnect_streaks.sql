WITH judged AS (
    SELECT account_id, attempt_id, started_at,
           EXISTS (SELECT 1 FROM session_records s
                   WHERE s.attempt_id = a.attempt_id AND state IN ('idle', 'busy', 'success'))
               AS good,
           row_number() OVER tries AS place,
           lead(started_at) OVER tries AS next_at
    FROM connect_attempts a
    WHERE account_id IS NOT NULL
    WINDOW tries AS (PARTITION BY account_id ORDER BY started_at, attempt_id)
), bad AS (
    SELECT *, place - row_number() OVER (PARTITION BY account_id ORDER BY place) AS streak
    FROM judged
    WHERE NOT good
)
SELECT first(attempt_id ORDER BY place) AS first_attempt_id, account_id,
       count(*) AS attempt_count, min(started_at) AS began_at, max(started_at) AS last_tried_at,
       last(next_at ORDER BY place) AS recovered_at
FROM bad
GROUP BY account_id, streak
