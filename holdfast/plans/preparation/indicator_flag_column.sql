(indicator_name IN ('channel_' || coalesce(channel, 'nan'), 'country_group_' || ${country_group_column}))::INT
