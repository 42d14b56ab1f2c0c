SELECT count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts,
    min(observation_date) AS first_date, max(observation_date) AS last_date,
    count(*) - count(DISTINCT (account_id, observation_date)) AS duplicate_rows,
    count(*) FILTER (is_churn = 1) AS n_churn, count(*) FILTER (is_churn = 0) AS n_retained,
    count(*) - count(is_churn) AS unmapped_labels, avg(is_churn) AS churn_rate,
    count(*) - (SELECT count(*) FROM (${modeling_dataset_build})) AS incomplete_rows
FROM (${cleaned_training_export})
