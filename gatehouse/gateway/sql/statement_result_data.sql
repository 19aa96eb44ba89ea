SELECT record_id, entry.key AS mime_type, session_id, entry.value AS result_text,
       length(entry.value)::INTEGER AS char_count
FROM (SELECT record_id, session_id, unnest(map_entries(stmt_output.mime_data)) AS entry
      FROM (SELECT DISTINCT ON (record_id) * FROM statement_records)
      WHERE statement_no IS NOT NULL AND state = 'available'
        AND stmt_output.status IS DISTINCT FROM 'error')
