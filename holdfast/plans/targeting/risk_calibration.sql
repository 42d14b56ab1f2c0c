SELECT model_name, (1 + len([k FOR k IN range(1, 10) IF risk_rank > (n * k + 9) // 10]))::INT AS risk_decile,
    count(*) AS n_rows, sum(is_churn)::BIGINT AS n_churn, n_churn / n_rows AS churn_rate,
    (2 * n_churn + z * z - z * sqrt(z * z + 4 * n_churn * (1 - churn_rate))) / (2 * (n_rows + z * z)) AS lo_conf,
    (2 * n_churn + z * z + z * sqrt(z * z + 4 * n_churn * (1 - churn_rate))) / (2 * (n_rows + z * z)) AS hi_conf,
    avg(churn_probability) AS mean_probability, avg((churn_probability - is_churn) ** 2) AS brier_score,
    coalesce(sum(at_risk), 0) AS expected_revenue_loss, coalesce(sum(is_churn * current_mrr), 0) AS actual_revenue_loss
FROM (${ranked_risk_scores}), (SELECT 1.959963984540054::DOUBLE AS z) GROUP BY 1, 2, z
