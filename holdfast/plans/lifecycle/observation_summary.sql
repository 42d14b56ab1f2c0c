SELECT coalesce(observation_date::VARCHAR, 'total') AS date_scope,
    count(*) AS n_observations, count(DISTINCT account_id) AS n_accounts,
    count(*) FILTER (is_churn) AS n_churn, count(*) FILTER (NOT is_churn) AS n_non_churn,
    ((100000 * n_churn // nullif(n_observations, 0) + 5) // 10) / 100 AS churn_rate_pct,
    min(day) AS first_date, max(day) AS last_date
FROM (SELECT *, observation_date AS day FROM observations)
GROUP BY ROLLUP (observation_date)
