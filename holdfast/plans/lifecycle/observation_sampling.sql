WITH RECURSIVE periods AS MATERIALIZED (
    FROM (${active_periods_ongoing}) UNION ALL FROM (${active_periods_churned})
), chain(account_id, origin, step, labelling_churn) AS (
    SELECT account_id, start_date, 1, churn_date FROM periods WHERE coalesce(churn_date > DATE '2020-03-02', true)
    UNION
    SELECT account_id, origin, step + 1, churn_date
    FROM (SELECT *, (origin + to_months(step + 1))::DATE - 7 AS review FROM chain) JOIN periods USING (account_id)
    WHERE review <= DATE '2020-05-10' AND start_date <= review AND coalesce(churn_date > review, true)
)
SELECT DISTINCT account_id, (origin + to_months(step))::DATE - 7 AS observation_date,
    coalesce(labelling_churn BETWEEN observation_date AND (origin + to_months(step + 1))::DATE - 8, false) AS is_churn
FROM chain
WHERE observation_date BETWEEN DATE '2020-02-09' AND DATE '2020-05-10'
