SELECT count(DISTINCT account_id) AS n_accounts
FROM (${named_metric_values})
WHERE metric_name = 'account_tenure' AND metric_time = TIMESTAMP '2020-05-10' AND metric_value >= 14
