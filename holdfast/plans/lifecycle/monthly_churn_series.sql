WITH months AS (
    SELECT first_day::DATE AS period_start, (first_day + INTERVAL 1 MONTH)::DATE AS period_end
    FROM generate_series(DATE '2020-01-01', DATE '2020-05-01', INTERVAL 1 MONTH) AS series(first_day)
), revenue AS (
    SELECT period_start, count(*) AS starters, count(*) FILTER (has_left) AS leavers,
        nullif(sum(mrr_before), 0) AS start_mrr, sum(mrr_after) AS kept_mrr,
        coalesce(sum(CASE WHEN has_left THEN mrr_before
                          WHEN mrr_after < mrr_before THEN mrr_before - mrr_after END), 0) AS lost_mrr
    FROM (${monthly_account_revenue})
    GROUP BY period_start
), activity AS (
    SELECT period_start, avg(fell_silent::INT) AS activity_churn_rate
    FROM (${monthly_account_activity})
    GROUP BY period_start
)
SELECT period_start, period_end, coalesce(starters, 0) AS n_start, coalesce(leavers, 0) AS n_churn,
    leavers / starters AS churn_rate,
    1 - pow(1 - churn_rate, 365 / (period_end - period_start)) AS annual_churn,
    lost_mrr / start_mrr AS mrr_churn_rate,
    kept_mrr / start_mrr AS net_mrr_retention_rate,
    activity_churn_rate
FROM months LEFT JOIN revenue USING (period_start) LEFT JOIN activity USING (period_start)
