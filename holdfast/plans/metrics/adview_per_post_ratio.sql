WITH stored AS (${named_metric_values})
SELECT account_id, metric_time, ads.metric_value AS num_value, posts.metric_value AS den_value,
    if(den_value > 0, coalesce(num_value, 0) / den_value, 0) AS metric_value
FROM (FROM stored WHERE metric_name = 'post_per_month') AS posts
LEFT JOIN (FROM stored WHERE metric_name = 'adview_per_month') AS ads USING (account_id, metric_time)
WHERE metric_time BETWEEN TIMESTAMP '2020-04-01' AND TIMESTAMP '2020-05-10'
