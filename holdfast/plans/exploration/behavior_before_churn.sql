WITH spans AS (
    SELECT *, observation_date - 7 * (weeks_before - 1) AS last_day
    FROM (SELECT DISTINCT * FROM observations), (SELECT unnest(range(1, 6))::INT AS weeks_before),
        (SELECT unnest(['post', 'newfriend', 'like', 'adview', 'dislike', 'unfriend', 'message', 'reply']) AS kind)
), counted AS (
    SELECT kind, weeks_before, is_churn, count(event_time) AS n_events
    FROM spans s LEFT JOIN (FROM account_events JOIN event_types USING (event_type_id)) e
        ON e.account_id = s.account_id AND event_type_name = kind
            AND event_time > last_day - 7 AND event_time <= last_day
    GROUP BY s.account_id, observation_date, is_churn, weeks_before, kind
)
SELECT kind AS event_type_name, weeks_before, is_churn, count(*) AS n_observations,
    avg((n_events > 0)::INT) AS active_share, avg(n_events) AS mean_events
FROM counted GROUP BY ALL
