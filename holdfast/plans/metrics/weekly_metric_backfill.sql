WITH typed AS (FROM account_events JOIN event_types USING (event_type_id)), weeks AS (${metric_weeks})
FROM (${weekly_count_metrics})
UNION ALL
SELECT account_id, metric_time, 'unfriend_28day_avg_84day_obs', count(*) * 28 / 84
FROM typed JOIN weeks ON event_time > metric_time - INTERVAL 84 DAY AND event_time <= metric_time
WHERE event_type_name = 'unfriend'
GROUP BY account_id, metric_time
UNION ALL
SELECT account_id, metric_time, 'days_since_newfriend', min(metric_date - event_time::DATE)
FROM typed JOIN weeks ON event_time::DATE <= metric_date
WHERE event_type_name = 'newfriend'
GROUP BY account_id, metric_time
UNION ALL
SELECT account_id, metric_date::TIMESTAMP, 'account_tenure', account_tenure FROM (${connected_tenure})
