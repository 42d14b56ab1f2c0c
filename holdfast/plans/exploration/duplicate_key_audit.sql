WITH per_key(table_name, copies, variants) AS (
    SELECT 'observations', count(*), count(DISTINCT observations)
    FROM observations GROUP BY account_id, observation_date
    UNION ALL
    SELECT 'training_export', count(*), count(DISTINCT training_export)
    FROM training_export GROUP BY account_id, observation_date
    UNION ALL
    SELECT 'churn_history', count(*), count(DISTINCT churn_history)
    FROM churn_history GROUP BY account_id, observation_date
    UNION ALL
    SELECT 'risk_scores', count(*), count(DISTINCT risk_scores)
    FROM risk_scores GROUP BY account_id, observation_date, model_name
    UNION ALL
    SELECT 'metric_values', count(*), count(DISTINCT metric_values)
    FROM metric_values GROUP BY account_id, metric_time, metric_name_id
), audited(table_name) AS (
    VALUES ('observations'), ('training_export'), ('churn_history'), ('risk_scores'), ('metric_values')
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(copies) AS n_keys,
    n_rows - n_keys AS duplicate_rows, count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys, duplicate_rows = 0 AS is_unique
FROM audited LEFT JOIN per_key USING (table_name)
GROUP BY table_name
