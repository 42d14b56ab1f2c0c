SELECT account_id, metric_time, metric_name, count(*)::DOUBLE AS metric_value
FROM (${events_by_metric_week})
GROUP BY ALL
