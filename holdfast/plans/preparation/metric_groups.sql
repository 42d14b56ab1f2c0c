WITH scores AS MATERIALIZED (${skew_metric_scores}),
links AS MATERIALIZED (FROM (${score_correlations}) WHERE correlation >= 0.5)
SELECT metric, group_number, if(group_size > 1, 'metric_group_' || group_number, metric) AS group_name, group_size,
    if(group_size > 1, 1 / (sqrt(0.5) * group_size), 1) AS weight
FROM (${linked_groups})
