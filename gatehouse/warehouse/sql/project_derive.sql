SELECT fact_id, f.units::BIGINT + 1 AS units, (f.units::BIGINT + 1) * 2 AS doubled
FROM daily_facts f
