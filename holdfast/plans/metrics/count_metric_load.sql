WITH stored AS (${named_metric_values})
FROM (
    SELECT *, false AS inserted FROM stored
    UNION ALL
    SELECT *, true FROM (${weekly_count_metrics}) ANTI JOIN stored USING (account_id, metric_time, metric_name)
)
WHERE metric_name IN ('post_per_month', 'adview_per_month', 'newfriend_per_month')
