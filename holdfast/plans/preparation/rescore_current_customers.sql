WITH segments AS MATERIALIZED (${current_segment_table})
SELECT account_id, observation_date, group_name AS feature, group_score AS feature_value FROM segments
UNION ALL
FROM (${current_category_dummies}) SEMI JOIN segments USING (account_id)
