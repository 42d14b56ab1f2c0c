-- The wide dataset with one row per observation and measure.
FROM (SELECT * EXCLUDE (channel, country) FROM churn_history)
UNPIVOT INCLUDE NULLS (amount FOR metric IN (* EXCLUDE (account_id, observation_date, is_churn)))
