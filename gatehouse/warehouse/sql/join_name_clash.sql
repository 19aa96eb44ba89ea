SELECT x.fact_id,
       x.revision AS revision_x, x.group_key AS group_key_x, x.measure AS measure_x,
       y.revision AS revision_y, y.group_key AS group_key_y, y.measure AS measure_y
FROM daily_facts x LEFT JOIN daily_facts y ON y.fact_id = x.fact_id AND y.revision > 1
WHERE x.revision = 1
