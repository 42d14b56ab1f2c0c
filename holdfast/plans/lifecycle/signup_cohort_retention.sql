WITH cohorts AS (
    SELECT account_id, date_trunc('month', min(start_date))::DATE AS cohort_month
    FROM subscriptions WHERE end_date IS NULL OR end_date > start_date GROUP BY account_id
), checks AS (
    SELECT *, last_day(cohort_month + to_months(months_since)) AS check_date
    FROM (SELECT *, unnest(range(datediff('month', cohort_month, DATE '2020-06-01')))::INT AS months_since FROM cohorts)
), standing AS (
    SELECT cohort_month, months_since, check_date, count(DISTINCT c.account_id) AS n_accounts,
        count(DISTINCT s.account_id) AS n_active, n_active / n_accounts AS retention_rate,
        coalesce(sum(mrr), 0) AS active_mrr
    FROM checks c LEFT JOIN subscriptions s
        ON s.account_id = c.account_id AND start_date <= check_date AND coalesce(end_date, 'infinity') > check_date
    GROUP BY cohort_month, months_since, check_date
)
SELECT *, if(round(first(active_mrr) OVER life, 2) > 0, active_mrr / first(active_mrr) OVER life, NULL)
    AS net_mrr_retention_rate
FROM standing WINDOW life AS (PARTITION BY cohort_month ORDER BY months_since)
