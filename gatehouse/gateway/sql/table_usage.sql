WITH split AS (
    SELECT *, regexp_extract_all(lower(code_text), '[^ \t\n\v\f\r]+') AS words
    FROM statement_records
)
SELECT words[i + 1] AS table_name,
       count(DISTINCT record_id) AS statement_count,
       count(DISTINCT session_id) AS session_count,
       count(DISTINCT record_id) FILTER (stmt_output.status = 'error') AS error_count,
       max(submitted_at) AS last_read_at
FROM (SELECT *, generate_subscripts(words, 1) AS i FROM split)
WHERE words[i] IN ('from', 'join') AND regexp_full_match(table_name, '\w+\.\w+')
GROUP BY table_name
