WITH lines AS (
    SELECT *,
           regexp_extract(line_text,
               '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:\d\d) (DEBUG|INFO|WARN|ERROR) (.*)',
               ['stamp', 'level', 'rest']) AS head,
           TRY_CAST(head['stamp'] AS TIMESTAMP) AS stamp
    FROM (SELECT DISTINCT * FROM app_logs)
), grouped AS (
    SELECT *, count(stamp) OVER (PARTITION BY app_id, container_no ORDER BY line_no) AS entry_no
    FROM lines
)
SELECT app_id, container_no, min(line_no) AS first_line_no, count(*) AS line_count,
       max(stamp) AS logged_at,
       max(head.level) FILTER (stamp IS NOT NULL) AS log_level,
       max(head.rest) FILTER (stamp IS NOT NULL) AS message,
       arg_max(line_text[12:], line_no) FILTER (line_text LIKE 'Caused by: %') AS root_cause
FROM grouped
GROUP BY app_id, container_no, entry_no
