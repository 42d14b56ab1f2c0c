SELECT n_start, n_churn, churn_rate AS measured_churn, 31 AS period_days,
    1 - pow(1 - churn_rate, 365 / 31) AS annual_churn,
    1 - pow(1 - churn_rate, 365 / 12 / 31) AS monthly_churn
FROM (${account_churn_rate})
