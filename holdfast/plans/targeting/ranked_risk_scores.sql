SELECT *, churn_probability * current_mrr AS at_risk, count(*) OVER (PARTITION BY model_name) AS n,
    row_number() OVER (PARTITION BY model_name ORDER BY churn_probability DESC, account_id, observation_date)
        AS risk_rank
FROM risk_scores
