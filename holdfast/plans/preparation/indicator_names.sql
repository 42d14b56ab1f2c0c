SELECT unnest(['channel_' || coalesce(channel, 'nan'), 'country_group_' || ${country_group_column}]) AS indicator_name
FROM churn_history
UNION
VALUES ('channel_nan'), ('country_group_nan')
