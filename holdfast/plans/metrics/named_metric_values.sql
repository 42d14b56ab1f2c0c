SELECT account_id, metric_time, metric_name, metric_value FROM metric_values JOIN metric_names USING (metric_name_id)
