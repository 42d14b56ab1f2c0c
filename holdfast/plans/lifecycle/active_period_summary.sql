SELECT period_status, count(*) AS n_periods, count(DISTINCT account_id) AS n_accounts,
    min(start_date) AS earliest_start, max(start_date) AS latest_start,
    min(churn_date) AS earliest_churn, max(churn_date) AS latest_churn
FROM (
    SELECT 'Ongoing' AS period_status, * FROM (${active_periods_ongoing})
    UNION ALL
    SELECT 'Churned', * FROM (${active_periods_churned})
)
GROUP BY period_status
