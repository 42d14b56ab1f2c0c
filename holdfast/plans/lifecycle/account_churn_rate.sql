WITH starters AS (
    SELECT DISTINCT account_id FROM subscriptions
    WHERE start_date <= DATE '2020-03-01' AND coalesce(end_date > DATE '2020-03-01', true)
), stayers AS (
    SELECT account_id FROM subscriptions
    WHERE start_date <= DATE '2020-04-01' AND coalesce(end_date > DATE '2020-04-01', true)
), heads AS (
    SELECT count(*) AS n_start, count(*) FILTER (account_id NOT IN (FROM stayers)) AS n_churn FROM starters
)
SELECT n_churn / nullif(n_start, 0) AS churn_rate, 1 - churn_rate AS retention_rate, n_start, n_churn
FROM heads
