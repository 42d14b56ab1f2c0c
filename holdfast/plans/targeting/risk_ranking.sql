SELECT model_name, risk_rank, account_id, observation_date, is_churn, current_mrr, churn_probability,
    avg(n + 1 - risk_rank) OVER (PARTITION BY model_name, churn_probability) / n AS risk_percentile,
    at_risk AS monthly_revenue_at_risk
FROM (${ranked_risk_scores})
