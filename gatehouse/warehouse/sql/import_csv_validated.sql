WITH split AS (
    SELECT file_id, line_text,
           [nullif(CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM csv_lines
    WHERE trim(line_text, ' ') <> '' AND line_text <> 'fact_id,fact_date,group_key,measure,extra'
), judged AS (
    SELECT *,
           CASE WHEN len(f) <> 5 THEN 'bad_shape'
                WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '\d{1,18}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d')
                     OR f[2] IS NOT NULL AND TRY_CAST(f[2] AS DATE) IS NULL THEN 'bad_date'
                WHEN NOT regexp_full_match(f[4], '-?\d+(\.\d+)?') THEN 'bad_measure'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS good
    FROM split
)
SELECT file_id, status, good[1]::BIGINT AS fact_id, good[2]::DATE AS fact_date,
       good[3] AS group_key, good[4]::DOUBLE AS measure, good[5] AS extra,
       CASE WHEN status <> 'ok' THEN line_text END AS rejected_text
FROM judged
