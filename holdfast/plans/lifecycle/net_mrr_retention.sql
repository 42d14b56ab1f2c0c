SELECT sum(mrr_after) / nullif(sum(mrr_before), 0) AS net_mrr_retention_rate,
    1 - net_mrr_retention_rate AS net_mrr_churn_rate,
    sum(mrr_before) AS start_mrr,
    sum(mrr_after) AS retain_mrr
FROM (${monthly_account_revenue})
WHERE period_start = DATE '2020-03-01'
