SELECT account_id, observation_date, group_name, count(*)::INT AS group_size, ${group_score_column} AS group_score,
    channel, country, customer_age
FROM (${current_metric_scores}) JOIN (${regression_groups}) USING (metric)
JOIN current_customers USING (account_id, observation_date)
GROUP BY account_id, observation_date, group_name, channel, country, customer_age
