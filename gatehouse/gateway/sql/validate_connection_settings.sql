WITH checked AS (
    SELECT *, concat_ws(',', CASE WHEN coalesce(user_name, '') = '' THEN 'no_user' END,
                             CASE WHEN coalesce(master_url, '') = '' THEN 'no_url' END,
                             CASE WHEN coalesce(jar_path, '') = '' THEN 'no_jar' END) AS problems
    FROM connect_attempts
)
SELECT attempt_id, problems = '' AS is_valid, problems,
       coalesce(connect_timeout, 300) AS timeout_s,
       CASE WHEN master_url ILIKE '%spark2%' AND master_url NOT ILIKE '%spark3%' THEN '2.4'
            ELSE '3.0' END AS spark_version
FROM checked
