WITH RECURSIVE reached(account_id, metric_date, since) AS (
    SELECT account_id, metric_date, min(start_date)
    FROM subscriptions JOIN (${metric_weeks}) ON start_date <= metric_date AND coalesce(end_date > metric_date, true)
    GROUP BY account_id, metric_date
    UNION
    SELECT account_id, metric_date, start_date FROM reached JOIN subscriptions USING (account_id)
    WHERE start_date < since AND end_date >= since - 31
)
SELECT account_id, metric_date, (metric_date - min(since))::INT AS account_tenure
FROM reached
GROUP BY account_id, metric_date
