SELECT model_name, if(risk_rank <= ceil(n / 10), 'High Priority', 'Standard') AS retention_priority,
    count(*) AS n_observations, count(*) FILTER (is_churn = 1) AS n_churn, avg(is_churn) AS churn_rate
FROM (${ranked_risk_scores})
GROUP BY model_name, retention_priority
