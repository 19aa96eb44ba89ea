SELECT state, count(*) AS row_count,
       coalesce(sum(len(log_lines)), 0)::BIGINT AS log_line_count,
       coalesce(sum(list_count(map_values(app_info))), 0)::BIGINT AS link_count,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM session_records
GROUP BY state
