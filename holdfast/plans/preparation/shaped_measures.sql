-- The measures that vary, with the transform that the shape of each calls for.
WITH measures AS (${history_measures})
FROM measures JOIN (
    SELECT metric, coalesce(skewness(amount) > 4 AND min(amount) >= 0, false) AS skew_score,
        coalesce(abs(skewness(amount)) > 4 AND min(amount) < 0, false) AS fattail_score
    FROM measures
    GROUP BY metric
    HAVING count(DISTINCT amount) > 1
) USING (metric)
