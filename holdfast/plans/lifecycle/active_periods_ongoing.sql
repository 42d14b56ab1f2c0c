WITH RECURSIVE reached(account_id, since) AS (
    SELECT account_id, min(start_date) FROM subscriptions
    WHERE start_date <= DATE '2020-05-10' AND coalesce(end_date > DATE '2020-05-10', true)
    GROUP BY account_id
    UNION
    SELECT account_id, start_date FROM reached JOIN subscriptions USING (account_id)
    WHERE start_date < since AND end_date >= since - 7
)
SELECT account_id, min(since) AS start_date, NULL::DATE AS churn_date FROM reached GROUP BY account_id
