SELECT account_id, metric_time::DATE AS observation_date, channel, country,
    (observation_date - date_of_birth) / 365 AS customer_age, latest.* EXCLUDE (account_id, metric_time)
FROM (${current_dataset_export}) AS latest JOIN accounts ON id = account_id
