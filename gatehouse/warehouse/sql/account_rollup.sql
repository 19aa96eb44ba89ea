SELECT a.account_id, a.user_name, f.*, s.*, c.*
FROM accounts a,
     LATERAL (SELECT count(*) AS fact_rows, sum(units)::BIGINT AS units_sum
              FROM daily_facts WHERE account_id = a.account_id) f,
     LATERAL (SELECT count(*) AS score_rows, avg(score) AS mean_score, max(score) AS best_score
              FROM scores WHERE user_id = a.account_id) s,
     LATERAL (SELECT count(*) AS attempt_count, max(started_at) AS last_attempt_at
              FROM connect_attempts WHERE account_id = a.account_id) c
