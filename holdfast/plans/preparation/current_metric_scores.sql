WITH accepted AS MATERIALIZED (
    FROM (
        FROM (SELECT * EXCLUDE (channel, country) FROM current_customers)
        UNPIVOT INCLUDE NULLS (amount FOR metric IN (* EXCLUDE (account_id, observation_date)))
    )
    JOIN (${score_parameters}) USING (metric)
    QUALIFY NOT bool_or(amount IS NULL OR (skew_score AND amount < 0)) OVER (PARTITION BY account_id)
)
SELECT account_id, observation_date, metric, (${tamed_amount} - mean) / std AS score FROM accepted
