SELECT *, percent_rank() OVER (PARTITION BY observation_date ORDER BY positive_engagement) AS engagement_percentile
FROM (
    SELECT account_id, observation_date, total_engagement AS positive_engagement, negative_engagement,
        total_activity, negative_activity_share
    FROM (SELECT *, ${engagement_columns} FROM (${observation_behavior}))
)
