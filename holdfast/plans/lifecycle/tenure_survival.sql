WITH terms AS (
    FROM subscriptions WHERE coalesce(end_date, 'infinity') > start_date
), lives AS (
    SELECT account_id, min(start_date) AS began, min(end_date) FILTER (is_churn) AS ended
    FROM (
        SELECT *, end_date <= '2020-05-10' AND NOT EXISTS (
            FROM terms later WHERE later.account_id = t.account_id
                AND later.start_date <= t.end_date + 14 AND coalesce(later.end_date, 'infinity') > t.end_date
        ) AS is_churn
        FROM terms t
    ) GROUP BY account_id HAVING began <= '2020-05-10'
), exits AS (
    SELECT coalesce(channel, '-na-') AS channel, (coalesce(ended, DATE '2020-05-10') - began)::INT AS tenure_days,
        count(ended) AS n_churned, count(*) - n_churned AS n_ongoing
    FROM lives LEFT JOIN accounts ON id = account_id GROUP BY 1, 2
), risks AS (
    SELECT *, (SELECT sum(n_churned + n_ongoing) FROM exits longer
               WHERE longer.channel = e.channel AND longer.tenure_days >= e.tenure_days)::BIGINT AS n_at_risk
    FROM exits e
)
SELECT *, product(1 - n_churned / n_at_risk) OVER (PARTITION BY channel ORDER BY tenure_days) AS survival FROM risks
