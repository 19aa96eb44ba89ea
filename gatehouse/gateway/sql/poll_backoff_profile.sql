WITH polls AS (
    SELECT row_number() OVER waiting AS poll_no,
           (epoch_us(received_at) - lag(epoch_us(received_at)) OVER waiting) // 1000 AS gap_ms
    FROM (SELECT DISTINCT * FROM gateway_responses)
    WHERE http_method = 'GET'
      AND regexp_full_match(url_path, '/sessions/\d{1,18}/statements/\d{1,18}')
    WINDOW waiting AS (
        PARTITION BY split_part(url_path, '/', 3)::BIGINT, split_part(url_path, '/', 5)::BIGINT
        ORDER BY received_at, response_id)
)
SELECT CASE WHEN poll_no <= 14 THEN 1 << (poll_no - 2) ELSE 5000 END::INTEGER AS pause_ms,
       count(*) AS poll_count, count(*) FILTER (gap_ms < pause_ms) AS early_count,
       avg(gap_ms - pause_ms) AS mean_overhead_ms, max(gap_ms) AS max_gap_ms
FROM polls
WHERE poll_no > 1
GROUP BY pause_ms
