SELECT DISTINCT model_name, dense_rank() OVER from_top AS point_number, churn_probability AS threshold,
    (sum(is_churn) OVER from_top)::BIGINT AS true_positives,
    (sum(1 - is_churn) OVER from_top)::BIGINT AS false_positives,
    true_positives / nullif(sum(is_churn) OVER per_model, 0) AS true_positive_rate,
    false_positives / nullif(sum(1 - is_churn) OVER per_model, 0) AS false_positive_rate,
    avg(is_churn) OVER from_top AS precision_rate
FROM risk_scores
WINDOW per_model AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY churn_probability DESC)
