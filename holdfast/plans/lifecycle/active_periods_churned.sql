WITH RECURSIVE reached(account_id, churn_date, since) AS (
    SELECT account_id, end_date, start_date FROM subscriptions AS ended
    WHERE end_date BETWEEN DATE '2020-02-09' AND DATE '2020-05-10' AND NOT EXISTS (
        FROM subscriptions AS renewal
        WHERE renewal.account_id = ended.account_id AND renewal.start_date <= ended.end_date + 14
            AND coalesce(renewal.end_date > ended.end_date, true)
    )
    UNION
    SELECT account_id, churn_date, start_date FROM reached JOIN subscriptions USING (account_id)
    WHERE start_date < since AND end_date >= since - 14
)
SELECT account_id, min(since) AS start_date, churn_date FROM reached GROUP BY account_id, churn_date
