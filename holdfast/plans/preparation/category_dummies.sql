SELECT account_id, observation_date, is_churn, indicator_name, ${indicator_flag_column} AS flag
FROM (SELECT *, unnest((SELECT list(indicator_name) FROM (${indicator_names}))) AS indicator_name FROM churn_history)
