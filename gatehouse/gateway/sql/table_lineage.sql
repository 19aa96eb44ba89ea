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
), paths(table_name, upstream_name, hops) USING KEY (table_name, upstream_name) AS (
    SELECT made, used, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.table_name, e.used, p.hops + 1
    FROM paths p JOIN edges e ON e.made = p.upstream_name
    WHERE e.used <> p.table_name
      AND NOT EXISTS (SELECT 1 FROM recurring.paths known
                      WHERE known.table_name = p.table_name AND known.upstream_name = e.used)
)
SELECT * FROM paths
