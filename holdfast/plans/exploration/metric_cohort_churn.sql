WITH known AS (
    FROM (${history_measures}) WHERE amount IS NOT NULL
), sorted AS (
    SELECT metric, amount, row_number() OVER by_amount - 1 AS place, lead(amount, 1, amount) OVER by_amount AS next,
        count(*) OVER (PARTITION BY metric) - 1 AS last_place
    FROM known
    WINDOW by_amount AS (PARTITION BY metric ORDER BY amount)
), edges AS (
    SELECT DISTINCT metric, amount + (next - amount) * (last_place * tenth % 10) / 10 AS edge
    FROM sorted JOIN range(11) AS tenths(tenth) ON place = last_place * tenth // 10
), cohorts AS (
    SELECT metric, (row_number() OVER by_edge)::INT AS cohort, edge AS lower_edge, lead(edge) OVER by_edge AS upper_edge
    FROM edges
    WINDOW by_edge AS (PARTITION BY metric ORDER BY edge)
    QUALIFY upper_edge IS NOT NULL
)
SELECT cohorts.*, count(amount) AS n_observations, avg(amount) AS mean_value, 100 * avg(is_churn::INT) AS churn_rate_pct
FROM cohorts
LEFT JOIN known ON known.metric = cohorts.metric AND (amount > lower_edge OR cohort = 1) AND amount <= upper_edge
GROUP BY ALL
