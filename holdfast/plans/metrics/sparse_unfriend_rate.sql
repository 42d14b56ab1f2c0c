SELECT account_id, DATE '2020-05-10' AS metric_date, count(*) AS total_count, count(*) * 28 / 84 AS rate_per_28_days
FROM account_events JOIN event_types USING (event_type_id)
WHERE event_type_name = 'unfriend' AND event_time > TIMESTAMP '2020-02-16' AND event_time <= TIMESTAMP '2020-05-10'
GROUP BY account_id
