SELECT account_id, observation_date, is_churn, channel, country,
    floor((observation_date - date_of_birth) / 365.25)::INT AS customer_age,
    greatest(observation_date - joined_on, 0)::INT AS account_tenure_days,
    COLUMNS('_per_month')::INT,
    plans.* EXCLUDE (account_id, observation_date, previous_plan)
FROM (
    SELECT DISTINCT * FROM observations
    QUALIFY count(DISTINCT is_churn) OVER (PARTITION BY account_id, observation_date) = 1
)
JOIN accounts ON id = account_id
JOIN (SELECT account_id, min(start_date) AS joined_on FROM subscriptions GROUP BY account_id) USING (account_id)
JOIN (${observation_behavior}) USING (account_id, observation_date)
JOIN (${subscription_features_build}) AS plans USING (account_id, observation_date)
