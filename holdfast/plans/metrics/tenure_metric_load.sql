WITH stored AS (
    FROM (${named_metric_values}) WHERE metric_name = 'account_tenure'
), candidates AS (
    SELECT account_id, metric_time, 'account_tenure' AS metric_name, max(metric_date - start_date)::DOUBLE
    FROM subscriptions JOIN (${metric_weeks}) ON start_date <= metric_date
    GROUP BY account_id, metric_time
)
SELECT *, false AS inserted FROM stored
UNION ALL
SELECT *, true FROM candidates ANTI JOIN stored USING (account_id, metric_time)
