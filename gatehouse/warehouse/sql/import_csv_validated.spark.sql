WITH split AS (
    SELECT file_id, line_text,
           from_csv(line_text, 'id string, day string, key string, measure string, extra string,
                                _corrupt_record string', map('escape', '"')) AS f
    FROM csv_lines
    WHERE trim(line_text) <> '' AND line_text <> 'fact_id,fact_date,group_key,measure,extra'
), judged AS (
    SELECT *, CASE WHEN f._corrupt_record IS NOT NULL THEN 'bad_shape'
                   WHEN coalesce(f.id, '') NOT RLIKE r'\A\d{1,18}\z' THEN 'bad_id'
                   WHEN f.day IS NOT NULL AND try_to_date(f.day, 'yyyy-MM-dd') IS NULL
                   THEN 'bad_date'
                   WHEN f.measure NOT RLIKE r'\A-?\d+(\.\d+)?\z' THEN 'bad_measure'
                   ELSE 'ok' END AS status,
           if(status = 'ok', f, NULL) AS ok
    FROM split
)
SELECT file_id, status, ok.id::BIGINT AS fact_id, ok.day::DATE AS fact_date, ok.key AS group_key,
       ok.measure::DOUBLE AS measure, ok.extra, if(status = 'ok', NULL, line_text) AS rejected_text
FROM judged
