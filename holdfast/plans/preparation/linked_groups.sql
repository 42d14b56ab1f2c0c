-- The connected sets of the enclosing query's "links", numbered by falling size and then by column order.
WITH RECURSIVE places AS (
    SELECT column_name AS metric, column_index AS place FROM duckdb_columns() WHERE table_name = 'churn_history'
), reached(metric, other) AS (
    SELECT metric_a, metric_a FROM links
    UNION
    SELECT metric, metric_b FROM reached JOIN links ON metric_a = other
), sets AS (
    SELECT reached.metric, count(*)::INT AS group_size, min(place) AS first_place
    FROM reached JOIN places ON places.metric = other
    GROUP BY reached.metric
)
SELECT metric, place, group_size, (dense_rank() OVER (ORDER BY group_size DESC, first_place))::INT AS group_number
FROM sets JOIN places USING (metric)
