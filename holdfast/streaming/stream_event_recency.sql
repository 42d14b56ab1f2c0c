SELECT account_id, event_type_name, max(event_time) AS last_event_time,
    (DATE '2020-05-31' - last_event_time::DATE)::INT AS days_since_event
FROM account_events JOIN event_types USING (event_type_id)
WHERE event_time::DATE <= DATE '2020-05-31'
GROUP BY account_id, event_type_name
