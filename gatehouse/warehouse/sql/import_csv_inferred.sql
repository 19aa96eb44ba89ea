WITH fields AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS column_no,
           unnest([fact_id::VARCHAR, fact_date::VARCHAR, nullif(group_key, ''),
                   measure::VARCHAR, units::VARCHAR]) AS field
    FROM daily_facts
)
SELECT column_no, column_name,
       CASE WHEN count(field) = 0 THEN 'text'
            WHEN bool_and(regexp_full_match(field, '-?\d+')) THEN 'integer'
            WHEN count(TRY_CAST(field AS DOUBLE)) = count(field) THEN 'number'
            WHEN count(TRY_CAST(field AS DATE)) = count(field) THEN 'date'
            ELSE 'text' END AS type_family,
       count(fields.column_no) AS row_count, count(field) AS filled_count
FROM (VALUES (1, 'fact_id'), (2, 'fact_date'), (3, 'group_key'), (4, 'measure'), (5, 'units'))
     header(column_no, column_name)
LEFT JOIN fields USING (column_no)
GROUP BY column_no, column_name
