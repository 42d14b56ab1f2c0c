SELECT account_id, wednesday::DATE AS metric_date, count(*) AS n_like_per_month
FROM account_events JOIN event_types USING (event_type_id)
JOIN generate_series(TIMESTAMP '2020-01-29', TIMESTAMP '2020-04-15', INTERVAL 7 DAY) AS weeks(wednesday)
    ON event_time >= wednesday - INTERVAL 28 DAY AND event_time < wednesday
WHERE event_type_name = 'like'
GROUP BY ALL
