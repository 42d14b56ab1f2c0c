WITH judged AS (
    SELECT e.*, event_time::DATE AS event_date, coalesce(event_type_name, '-na-') AS type_name,
        account_id NOT IN (SELECT id FROM accounts) AS is_unknown,
        NOT EXISTS (
            FROM subscriptions s WHERE s.account_id = e.account_id
                AND start_date <= e.event_time::DATE AND coalesce(end_date, 'infinity') > e.event_time::DATE
        ) AS is_unsubscribed,
        count(*) OVER (PARTITION BY account_id, event_time::DATE, event_type_name) AS own_events
    FROM account_events e LEFT JOIN event_types USING (event_type_id)
), calendar AS (
    FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
          FROM judged),
        (SELECT event_type_name AS type_name FROM event_types UNION SELECT '-na-')
)
SELECT event_date, type_name AS event_type_name, count(account_id) AS n_events,
    count(DISTINCT account_id) AS n_accounts, coalesce(max(own_events), 0) AS top_account_events,
    n_events - count(DISTINCT (account_id, event_time, event_type_id)) FILTER (account_id IS NOT NULL) AS n_repeats,
    count(*) FILTER (received_date > event_date) AS n_late, count(*) FILTER (received_date < event_date) AS n_future,
    count(*) FILTER (is_unknown) AS n_unknown_account, count(*) FILTER (is_unsubscribed) AS n_unsubscribed
FROM calendar LEFT JOIN judged USING (event_date, type_name) GROUP BY event_date, type_name
