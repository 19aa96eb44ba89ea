WITH RECURSIVE split AS (
    SELECT regexp_extract_all(lower(code_text), '[^ \t\n\v\f\r]+') AS words
    FROM statement_records
    WHERE state = 'available' AND stmt_output.status = 'ok'
), edges AS (
    SELECT DISTINCT
           CASE WHEN words[3:5] = ['if', 'not', 'exists'] THEN words[6] ELSE words[3] END AS made,
           words[i + 1] AS used
    FROM (SELECT words, generate_subscripts(words, 1) AS i FROM split)
    WHERE words[1:2] = ['create', 'table'] AND words[i] IN ('from', 'join') AND made <> used
      AND regexp_full_match(made, '\w+\.\w+') AND regexp_full_match(used, '\w+\.\w+')
), links AS (
    SELECT made AS one, used AS other FROM edges UNION SELECT used, made FROM edges
), labelled(table_name, group_name) USING KEY (table_name) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT other, min(l.group_name)
    FROM labelled l
    JOIN links ON one = l.table_name
    JOIN recurring.labelled known ON known.table_name = other
    WHERE l.group_name < known.group_name
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size FROM labelled
