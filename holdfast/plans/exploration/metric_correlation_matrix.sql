WITH variables AS (${history_variables}), paired AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.amount + 0 * b.amount AS x, b.amount + 0 * a.amount AS y
    FROM variables AS a JOIN variables AS b USING (line)
)
SELECT metric_a, metric_b, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired
GROUP BY metric_a, metric_b
