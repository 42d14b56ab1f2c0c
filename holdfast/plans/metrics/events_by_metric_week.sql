-- Every event of a listed type, once for each weekly 28-day window that holds it.
SELECT *, event_type_name || '_per_month' AS metric_name
FROM account_events JOIN event_types USING (event_type_id)
JOIN (${metric_weeks}) ON event_time >= metric_time - INTERVAL 28 DAY AND event_time < metric_time
