-- The measures and the label. One row of nulls keeps every variable present when the table is empty.
FROM (
    SELECT * EXCLUDE (channel, country, account_id, observation_date) REPLACE (is_churn::DOUBLE AS is_churn),
        row_number() OVER (ORDER BY account_id, observation_date, is_churn) AS line
    FROM churn_history
    UNION ALL BY NAME
    SELECT 0 AS line
)
UNPIVOT INCLUDE NULLS (amount FOR metric IN (* EXCLUDE (line)))
