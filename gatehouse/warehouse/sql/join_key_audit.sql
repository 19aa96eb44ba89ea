WITH probes AS (
    SELECT 'facts_accounts' AS join_name, account_id AS join_key,
           (SELECT count(*) FROM accounts r WHERE r.account_id = l.account_id) AS matches
    FROM daily_facts l
    UNION ALL
    SELECT 'facts_scores', account_id,
           (SELECT count(*) FROM scores r WHERE r.user_id = l.account_id)
    FROM daily_facts l
    UNION ALL
    SELECT 'statements_sessions', session_id,
           (SELECT count(*) FROM session_records r WHERE r.session_id = l.session_id)
    FROM statement_records l
)
SELECT join_name,
       count(matches) AS left_rows,
       count(matches) FILTER (join_key IS NULL) AS null_key_rows,
       count(join_key) FILTER (matches = 0) AS unmatched_rows,
       count(DISTINCT join_key) FILTER (matches = 0) AS unmatched_keys,
       coalesce(max(matches), 0) AS max_matches,
       (coalesce(sum(matches), 0) + count(*) FILTER (matches = 0))::BIGINT AS joined_rows
FROM (VALUES ('facts_accounts'), ('facts_scores'), ('statements_sessions')) names(join_name)
LEFT JOIN probes USING (join_name)
GROUP BY join_name
