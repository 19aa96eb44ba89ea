-- Unlike the job, this trusts each member to have its usual type.
WITH parsed AS (
    SELECT response_id, body, if(body RLIKE r'\A\s*\{', try_parse_json(body), NULL) AS doc
    FROM gateway_responses
)
SELECT DISTINCT response_id,
       CASE WHEN doc IS NOT NULL THEN 'ok'
            WHEN coalesce(btrim(body, '\n'), '') = '' THEN 'empty'
            ELSE 'malformed' END AS decode_status,
       try_variant_get(doc, '$.id', 'bigint') AS body_id,
       try_variant_get(doc, '$.state', 'string') AS state,
       try_variant_get(doc, '$.kind', 'string') AS kind,
       try_variant_get(doc, '$.appId', 'string') AS app_id,
       try_variant_get(doc, '$.msg', 'string') AS message,
       try_variant_get(doc, '$.output.status', 'string') AS output_status,
       array_size(try_variant_get(doc, '$.log', 'array<variant>')) AS log_count
FROM parsed
