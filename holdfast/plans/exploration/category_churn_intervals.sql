SELECT category_column, coalesce(level, '-na-') AS category, ${churn_interval_columns}
FROM (SELECT *, 1.959963984540054::DOUBLE AS z FROM churn_history)
UNPIVOT INCLUDE NULLS (level FOR category_column IN (channel, country))
GROUP BY category_column, category, z
