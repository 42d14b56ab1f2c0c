SELECT split_name, count(is_churn) AS n_rows, count(*) FILTER (is_churn = 1) AS n_churn, avg(is_churn) AS churn_rate,
    min(observation_date) AS first_date, max(observation_date) AS last_date
FROM (VALUES ('train'), ('embargo'), ('test')) AS splits(split_name)
LEFT JOIN (${modeling_dataset_build}) ON split_name = CASE
    WHEN observation_date < DATE '2020-03-11' THEN 'train'
    WHEN observation_date < DATE '2020-04-11' THEN 'embargo'
    ELSE 'test' END
GROUP BY split_name
