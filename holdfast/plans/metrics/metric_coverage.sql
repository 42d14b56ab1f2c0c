SELECT metric_name_id, metric_name, count(account_id) AS n_rows,
    min(metric_time) AS first_metric_time, max(metric_time) AS last_metric_time,
    min(metric_value) AS min_value, max(metric_value) AS max_value
FROM metric_names LEFT JOIN metric_values USING (metric_name_id)
GROUP BY ALL
