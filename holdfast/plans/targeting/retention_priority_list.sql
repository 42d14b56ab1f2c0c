SELECT model_name, risk_rank, account_id, observation_date, is_churn, current_plan, current_mrr,
    upgrade_last_90d, downsell_last_90d, churn_probability, at_risk AS expected_monthly_revenue_at_risk,
    'High Priority' AS retention_priority, min(churn_probability) OVER (PARTITION BY model_name) AS threshold
FROM (${ranked_risk_scores})
WHERE risk_rank <= ceil(n / 10)
