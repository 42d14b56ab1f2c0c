WITH scores AS MATERIALIZED (${skew_metric_scores}), placed AS (
    SELECT metric, (row_number() OVER (ORDER BY group_number, metric))::INT AS place FROM (${metric_groups})
)
SELECT metric_a, metric_b, a.place AS position_a, b.place AS position_b, correlation
FROM (${score_correlations}) JOIN placed AS a ON a.metric = metric_a JOIN placed AS b ON b.metric = metric_b
