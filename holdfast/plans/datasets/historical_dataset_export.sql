SELECT account_id, observation_date, is_churn, channel, country,
    (observation_date - date_of_birth) / 365 AS customer_age,
    ${metric_columns}
FROM (SELECT DISTINCT * FROM observations)
JOIN accounts ON id = account_id
JOIN (${named_metric_values}) USING (account_id)
WHERE metric_time > observation_date - 7 AND metric_time <= observation_date
    AND metric_time BETWEEN TIMESTAMP '2020-02-09' AND TIMESTAMP '2020-05-10'
GROUP BY ALL
