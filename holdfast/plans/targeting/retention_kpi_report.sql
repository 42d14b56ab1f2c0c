SELECT model_name, count(*) AS test_observations, count(*) FILTER (listed) AS targeted_observations,
    min(churn_probability) FILTER (listed) AS threshold,
    count(*) FILTER (is_churn = 1) AS actual_churners, count(*) FILTER (is_churn = 1 AND listed) AS captured_churners,
    actual_churners / test_observations AS overall_churn_rate,
    captured_churners / targeted_observations AS target_churn_rate,
    if(actual_churners = 0, 0, captured_churners / actual_churners) AS capture_rate,
    if(actual_churners = 0, 0, target_churn_rate / overall_churn_rate) AS lift,
    sum(coalesce(at_risk, 0)) AS total_revenue_at_risk,
    sum(coalesce(at_risk, 0)) FILTER (listed) AS high_priority_revenue_at_risk,
    if(total_revenue_at_risk = 0, 0, high_priority_revenue_at_risk / total_revenue_at_risk)
        AS high_priority_revenue_share
FROM (SELECT *, risk_rank <= ceil(n / 10) AS listed FROM (${ranked_risk_scores}))
GROUP BY model_name
