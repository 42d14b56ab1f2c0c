SELECT feature, median(amount) FILTER (is_churn = 0) AS retained_median,
    median(amount) FILTER (is_churn = 1) AS churned_median, churned_median - retained_median AS difference,
    avg(amount) FILTER (is_churn = 0) AS retained_mean, avg(amount) FILTER (is_churn = 1) AS churned_mean
FROM (
    SELECT COLUMNS(*)::DOUBLE FROM (
        SELECT is_churn, COLUMNS('_per_month'), customer_age, account_tenure_days, current_mrr, ${engagement_columns}
        FROM (${cleaned_training_export})
        UNION ALL BY NAME
        SELECT NULL AS is_churn
    )
)
UNPIVOT INCLUDE NULLS (amount FOR feature IN (* EXCLUDE (is_churn)))
GROUP BY feature
