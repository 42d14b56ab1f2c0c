SELECT *, n_event / nullif(n_account, 0) AS events_per_account, 365 / 28 AS n_months,
    events_per_account / n_months AS events_per_account_per_month
FROM (
    SELECT event_type_name, count(*) AS n_event, (
        SELECT count(DISTINCT account_id) FROM subscriptions
        WHERE start_date <= DATE '2020-12-31' AND coalesce(end_date >= DATE '2020-01-01', true)
    ) AS n_account
    FROM account_events JOIN event_types USING (event_type_id)
    WHERE event_time BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2020-12-31'
    GROUP BY event_type_name
)
