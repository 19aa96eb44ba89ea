SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS response_count,
       count(*) FILTER (http_status >= 400) AS http_error_count,
       count(*) FILTER (http_status IS NULL) AS dropped_count,
       count(*) FILTER (http_status = 200 AND coalesce(trim(body, chr(10)), '') = '')
           AS empty_count,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM gateway_responses)
GROUP BY hour_start
