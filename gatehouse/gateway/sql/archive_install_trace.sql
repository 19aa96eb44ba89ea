WITH requests AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc,
           row_number() OVER (PARTITION BY install_id ORDER BY received_at, request_id) AS n,
           count(*) OVER (PARTITION BY install_id) AS request_count
    FROM (SELECT DISTINCT * FROM file_requests WHERE install_id IS NOT NULL)
), judged AS (
    SELECT * FROM requests QUALIFY n = max(n) OVER (PARTITION BY install_id, operation)
)
SELECT r.install_id, r.account_id, r.received_at AS started_at, r.request_count,
       coalesce((m.doc -> 'boolean')::VARCHAR = 'true', false) AS folder_ok,
       CASE WHEN c.n IS NULL THEN 'unfinished'
            WHEN coalesce(c.redirect_url, '') = '' THEN 'no_redirect'
            WHEN u.n IS NULL THEN 'unfinished'
            WHEN u.exit_code <> 0 THEN 'upload_failed'
            WHEN g.n IS NULL THEN 'unchecked'
            WHEN json_type(g.doc, '$.FileStatus.length') LIKE '%INT'
                 AND TRY_CAST(g.doc ->> '$.FileStatus.length' AS BIGINT) = u.archive_bytes
            THEN 'verified'
            ELSE 'unconfirmed' END AS outcome,
       CASE CASE outcome WHEN 'no_redirect' THEN coalesce(c.http_status::VARCHAR, 'none')
                         WHEN 'upload_failed' THEN coalesce(u.http_status::VARCHAR, 'none') END
            WHEN '403' THEN 'credentials'
            WHEN '404' THEN 'address'
            WHEN 'none' THEN 'unreachable' END AS hint
FROM requests r
LEFT JOIN judged m ON m.install_id = r.install_id AND m.operation = 'MKDIRS'
LEFT JOIN judged c ON c.install_id = r.install_id AND c.operation = 'CREATE'
LEFT JOIN judged u ON u.install_id = r.install_id AND u.operation = 'UPLOAD' AND u.n > c.n
LEFT JOIN judged g ON g.install_id = r.install_id AND g.operation = 'GETFILESTATUS' AND g.n > u.n
WHERE r.n = 1
