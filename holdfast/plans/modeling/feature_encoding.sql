WITH modeling AS MATERIALIZED (${modeling_dataset_build}),
numbers AS (
    FROM (
        SELECT account_id, observation_date,
            COLUMNS(* EXCLUDE (account_id, observation_date, is_churn, channel, country, current_plan))::DOUBLE
        FROM modeling
    )
    UNPIVOT (amount FOR feature IN (* EXCLUDE (account_id, observation_date)))
), categories AS (
    FROM modeling UNPIVOT (level FOR source IN (channel, country, current_plan))
), scales AS (
    SELECT feature, avg(amount) AS mean, if(count(DISTINCT amount) > 1, stddev_pop(amount), 1) AS deviation
    FROM numbers WHERE observation_date < DATE '2020-03-11'
    GROUP BY feature
), levels AS (
    SELECT DISTINCT source, level AS known FROM categories WHERE observation_date < DATE '2020-03-11'
)
FROM (
    SELECT account_id, observation_date, feature, (amount - mean) / deviation AS feature_value
    FROM numbers JOIN scales USING (feature)
    UNION ALL
    SELECT account_id, observation_date, source || '_' || known, (level = known)::DOUBLE
    FROM categories JOIN levels USING (source)
)
WHERE observation_date >= DATE '2020-04-11'
