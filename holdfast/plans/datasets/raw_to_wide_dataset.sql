WITH base AS MATERIALIZED (${weekly_metric_backfill}),
store AS MATERIALIZED (
    FROM base
    UNION ALL
    FROM (
        WITH metric_values AS (SELECT * RENAME (metric_name AS metric_name_id) FROM base),
        metric_names AS (SELECT DISTINCT metric_name AS metric_name_id, metric_name FROM base)
        FROM (${derived_metric_load})
    )
)
FROM (
    WITH observations AS (${observation_sampling}),
    metric_values AS (SELECT * RENAME (metric_name AS metric_name_id) FROM store),
    metric_names AS (SELECT DISTINCT metric_name AS metric_name_id, metric_name FROM store)
    FROM (${historical_dataset_export})
)
