SELECT account_id, observation_date, is_churn, group_name, string_agg(metric, ', ' ORDER BY place) AS group_metrics,
    ${group_score_column} AS group_score
FROM (${fat_tail_scores}) JOIN (${regression_groups}) USING (metric)
GROUP BY account_id, observation_date, is_churn, group_name
