SELECT metric, count(amount) AS n_values, avg(coalesce(amount <> 0, true)::INT) FILTER (line > 0) AS nonzero,
    avg(amount) AS mean, stddev_samp(amount) AS std,
    CASE WHEN n_values < 3 THEN NULL WHEN min(amount) = max(amount) THEN 0 ELSE skewness(amount) END AS skew,
    min(amount) AS min_value,
    quantile_cont(amount, 0.01) AS pct_1, quantile_cont(amount, 0.25) AS pct_25, quantile_cont(amount, 0.5) AS pct_50,
    quantile_cont(amount, 0.75) AS pct_75, quantile_cont(amount, 0.99) AS pct_99,
    max(amount) AS max_value
FROM (${history_variables})
GROUP BY metric
