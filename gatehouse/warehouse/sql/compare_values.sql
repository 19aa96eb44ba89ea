SELECT fact_id, revision,
       units = 20 AS is_twenty,
       units <= 20 AS at_most_twenty,
       measure > 500 AS is_large,
       measure > units AS exceeds_units,
       fact_date >= DATE '2024-01-01' AS is_recent,
       group_key = 'general' AS is_general
FROM daily_facts
