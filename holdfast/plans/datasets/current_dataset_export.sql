SELECT account_id, metric_time,
    ${metric_columns},
    sum(if(metric_name = 'unfriend_per_newfriend_scaled', metric_value, 0)) AS unfriend_per_newfriend_scaled,
    sum(if(metric_name = 'unfriend_28day_avg_84day_obs', metric_value, 0)) AS unfriend_28day_avg_84day_obs
FROM (${named_metric_values}) AS stored
WHERE metric_time = (SELECT max(metric_time) FROM metric_values) AND EXISTS (
    FROM subscriptions
    WHERE subscriptions.account_id = stored.account_id
        AND start_date <= metric_time::DATE AND coalesce(end_date > metric_time::DATE, true)
)
GROUP BY account_id, metric_time
HAVING account_tenure >= 14
