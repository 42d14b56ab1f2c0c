SELECT country_group, ${churn_interval_columns}
FROM (SELECT is_churn, ${country_group_column} AS country_group, 1.959963984540054::DOUBLE AS z FROM churn_history)
GROUP BY country_group, z
