SELECT attempt_id,
       CASE WHEN coalesce(jar_path, '') = '' THEN 'none'
            WHEN jar_path ILIKE 'hdfs://%' THEN 'hdfs'
            WHEN jar_path ILIKE 'file://%' THEN 'file'
            WHEN jar_path ILIKE 'http://%' OR jar_path ILIKE 'https://%' THEN 'web'
            ELSE 'other' END AS jar_source,
       CASE WHEN master_url ILIKE '%spark2%' AND master_url NOT ILIKE '%spark3%' THEN '2.4'
            ELSE '3.0' END AS spark_version,
       nullif(regexp_extract(jar_path, '-(\d+\.\d+)-\d+\.\d+\.jar$', 1), '') AS archive_version,
       nullif(regexp_extract(jar_path, '-\d+\.\d+-(\d+\.\d+)\.jar$', 1), '') AS archive_scala,
       CASE WHEN jar_source = 'none' THEN 'missing'
            WHEN jar_source = 'web' THEN 'needs_internet'
            WHEN jar_source = 'other' THEN 'unknown_location'
            WHEN archive_version IS NULL THEN 'unversioned'
            WHEN archive_version <> spark_version THEN 'wrong_version'
            WHEN archive_scala <> '2.12' THEN 'wrong_scala'
            ELSE 'usable' END AS verdict
FROM connect_attempts
