WITH stored AS (${named_metric_values}),
ratios(ratio) AS (
    VALUES ('adview_per_post'), ('reply_per_message'), ('like_per_post'), ('post_per_message'),
        ('unfriend_per_newfriend')
), candidates AS (
    SELECT below.account_id, below.metric_time, ratio AS metric_name,
        if(below.metric_value > 0, coalesce(above.metric_value, 0) / below.metric_value, 0) AS metric_value
    FROM ratios
    JOIN stored AS below ON below.metric_name = split_part(ratio, '_per_', 2) || '_per_month'
    LEFT JOIN stored AS above ON above.metric_name = split_part(ratio, '_per_', 1) || '_per_month'
        AND above.account_id = below.account_id AND above.metric_time = below.metric_time
    UNION ALL
    SELECT was.account_id, was.metric_time + INTERVAL 28 DAY, 'newfriend_pcnt_chng',
        coalesce(now.metric_value, 0) / was.metric_value - 1
    FROM stored AS was
    LEFT JOIN stored AS now ON now.account_id = was.account_id AND now.metric_name = was.metric_name
        AND now.metric_time = was.metric_time + INTERVAL 28 DAY
    WHERE was.metric_name = 'newfriend_per_month' AND was.metric_value > 0
        AND was.metric_time + INTERVAL 28 DAY <= (SELECT max(metric_time) FROM metric_values)
)
FROM candidates ANTI JOIN stored USING (account_id, metric_time, metric_name)
