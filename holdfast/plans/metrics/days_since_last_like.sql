SELECT account_id, metric_date, max(event_time::DATE) AS last_date, (metric_date - last_date)::INT AS days_since_event
FROM account_events JOIN event_types USING (event_type_id)
JOIN (VALUES (DATE '2020-05-03'), (DATE '2020-05-10')) AS weeks(metric_date) ON event_time::DATE <= metric_date
WHERE event_type_name = 'like'
GROUP BY account_id, metric_date
