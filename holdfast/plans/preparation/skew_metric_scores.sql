SELECT account_id, observation_date, is_churn, metric, skew_score,
    (tamed - avg(tamed) OVER per_metric) / stddev_samp(tamed) OVER per_metric AS score
FROM (SELECT *, CASE WHEN skew_score THEN ln(1 + amount) ELSE amount END AS tamed FROM (${shaped_measures}))
WINDOW per_metric AS (PARTITION BY metric)
