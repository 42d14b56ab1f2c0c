SELECT (churn_mrr + downsell_mrr) / nullif(start_mrr, 0) AS mrr_churn_rate, *
FROM (
    SELECT sum(mrr_before) AS start_mrr,
        coalesce(sum(mrr_before) FILTER (has_left), 0) AS churn_mrr,
        coalesce(sum(mrr_before - mrr_after) FILTER (mrr_after < mrr_before), 0) AS downsell_mrr
    FROM (${monthly_account_revenue})
    WHERE period_start = DATE '2020-03-01'
)
