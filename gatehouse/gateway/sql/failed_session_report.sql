SELECT session_id, state, kind, proxy_user, owner_name, app_id,
       coalesce(len(log_lines), 0)::INTEGER AS line_count,
       line_count > 0 AS has_log,
       (SELECT string_agg(link.key || '=' || link.value, ';' ORDER BY link.key)
        FROM (SELECT unnest(map_entries(app_info)) AS link)) AS app_details,
       'yarn logs -applicationId ' || app_id AS logs_command
FROM (SELECT DISTINCT ON (session_id) * FROM session_records)
WHERE state IN ('dead', 'error', 'killed', 'shutting_down')
