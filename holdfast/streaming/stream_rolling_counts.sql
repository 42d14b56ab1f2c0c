SELECT account_id, event_type_name, event_time::DATE + days_later::INT AS metric_date, count(*) AS n_events
FROM (SELECT *, unnest(range(1, 29)) AS days_later FROM account_events JOIN event_types USING (event_type_id))
WHERE dayname(metric_date) = 'Sunday'
GROUP BY ALL
