SELECT * FROM scores
WHERE regexp_full_match(scored_on, '\d{4}-\d\d-\d\d')
  AND TRY_CAST(scored_on AS DATE) >= DATE '2024-01-01'
