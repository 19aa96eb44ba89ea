SELECT owner_name,
       CASE WHEN coalesce(proxy_user, '') = '' THEN 'service'
            WHEN proxy_user = owner_name THEN 'self'
            ELSE 'other' END AS ran_as,
       count(*) AS session_count,
       count(*) FILTER (state IN ('dead', 'error', 'killed', 'shutting_down')) AS failed_count,
       count(*) FILTER (list_bool_or(
           [l ILIKE '%impersonate%' OR l ILIKE '%permission denied%' FOR l IN log_lines]))
           AS denied_count,
       max(created_at) AS last_created_at
FROM (SELECT DISTINCT ON (session_id) * FROM session_records)
GROUP BY owner_name, ran_as
