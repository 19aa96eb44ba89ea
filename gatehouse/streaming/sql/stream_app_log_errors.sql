SELECT app_id,
       count(*) OVER app AS error_count,
       count(DISTINCT container_no) OVER app AS container_count,
       container_no, line_no, line_text
FROM (SELECT DISTINCT * FROM app_logs)
WHERE line_text LIKE 'Exception%' OR line_text LIKE 'Error%'
WINDOW app AS (PARTITION BY app_id)
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY container_no, line_no) = 1
