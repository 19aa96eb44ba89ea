SELECT record_id, '/sessions/' || session_id || '/statements' AS url_path,
       '{"code":"' || array_to_string(
           [CASE WHEN len(to_json(c)::VARCHAR) = 8 THEN printf('\u%04X', unicode(c))
                 ELSE (to_json(c)::VARCHAR)[2:-2] END
            FOR c IN string_split(code_text, '')], '') || '"}' AS request_body
FROM (SELECT DISTINCT ON (record_id) * FROM statement_records)
WHERE code_text IS NOT NULL
