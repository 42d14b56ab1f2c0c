SELECT avg(fell_silent::INT) AS churn_rate, 1 - churn_rate AS retention_rate,
    count(*) AS n_start, count(*) FILTER (fell_silent) AS n_churn
FROM (${monthly_account_activity})
WHERE period_start = DATE '2020-03-01'
