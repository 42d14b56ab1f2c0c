WITH friends AS (FROM (${named_metric_values}) WHERE metric_name = 'newfriend_per_month')
SELECT was.account_id, was.metric_time + INTERVAL 28 DAY AS metric_time,
    was.metric_value AS start_value, now.metric_value AS end_value,
    coalesce(end_value, 0) / start_value - 1 AS percent_change
FROM friends AS was
LEFT JOIN friends AS now ON now.account_id = was.account_id AND now.metric_time = was.metric_time + INTERVAL 28 DAY
WHERE was.metric_value > 0 AND was.metric_time BETWEEN TIMESTAMP '2020-03-04' AND TIMESTAMP '2020-04-12'
