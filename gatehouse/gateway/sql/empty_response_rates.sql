SELECT received_at::DATE AS received_on, http_client,
       count(*) AS response_count,
       count(*) FILTER (http_status = 200) AS status_200_count,
       count(*) FILTER (http_status = 200 AND coalesce(trim(body, chr(10)), '') = '')
           AS empty_count,
       empty_count / nullif(status_200_count, 0) AS empty_share
FROM (SELECT DISTINCT * FROM gateway_responses) LEFT JOIN connect_attempts USING (attempt_id)
GROUP BY received_on, http_client
