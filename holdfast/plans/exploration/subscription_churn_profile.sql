SELECT dimension, category, count(*) AS n_observations, sum(is_churn)::BIGINT AS n_churn, avg(is_churn) AS churn_rate
FROM (
    SELECT is_churn, COLUMNS('current_plan|bill_period_months|_last_90d')::VARCHAR
    FROM (${cleaned_training_export})
    WHERE is_churn IS NOT NULL
)
UNPIVOT (category FOR dimension IN (* EXCLUDE (is_churn)))
GROUP BY dimension, category
