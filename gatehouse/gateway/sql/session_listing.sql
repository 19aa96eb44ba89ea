WITH responses AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM gateway_responses)
), lists AS (
    SELECT response_id, coalesce(json_type(doc, '$.sessions') = 'ARRAY', false) AS has_list,
           CASE WHEN has_list THEN json_extract(doc, '$.sessions[*]') ELSE [] END AS listed
    FROM responses
    WHERE http_method = 'GET' AND url_path = '/sessions'
), items AS (
    SELECT response_id, has_list, generate_subscripts(listed, 1) AS item_no, unnest(listed) AS item
    FROM lists
    UNION ALL
    SELECT response_id, has_list, 0, NULL FROM lists WHERE len(listed) = 0
)
SELECT response_id, item_no::INTEGER AS item_no, has_list,
       CASE WHEN json_type(item, '$.id') LIKE '%INT' THEN TRY_CAST(item ->> 'id' AS BIGINT) END
           AS session_id,
       CASE json_type(item, '$.state') WHEN 'VARCHAR' THEN item ->> '$.state' END AS state,
       CASE json_type(item, '$.owner') WHEN 'VARCHAR' THEN item ->> '$.owner' END AS owner_name,
       CASE json_type(item, '$.proxyUser') WHEN 'VARCHAR' THEN item ->> '$.proxyUser' END
           AS proxy_user
FROM items
