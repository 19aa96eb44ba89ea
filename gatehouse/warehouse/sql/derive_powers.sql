SELECT fact_id, revision, units,
       units::BIGINT * units AS squared,
       units::BIGINT * units * units AS cubed,
       units % 2 = 0 AS is_even
FROM daily_facts
WHERE units <= 20
