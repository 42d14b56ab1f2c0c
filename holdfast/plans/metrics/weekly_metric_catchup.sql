SELECT account_id, metric_time, metric_name, count(*)::DOUBLE AS metric_value, loaded_on
FROM (${events_by_metric_week})
JOIN (SELECT metric_date AS loaded_on FROM (${metric_weeks})) ON received_date < loaded_on AND metric_date <= loaded_on
GROUP BY account_id, metric_time, metric_name, loaded_on
QUALIFY row_number() OVER (PARTITION BY account_id, metric_time, metric_name ORDER BY loaded_on) = 1
