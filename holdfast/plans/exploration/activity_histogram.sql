WITH everyone AS (
    SELECT is_churn, ${engagement_columns} FROM (${cleaned_training_export})
), kept AS (
    SELECT is_churn, total_activity AS activity FROM everyone
    QUALIFY 100 * (rank() OVER (ORDER BY activity) - 1) <= 99 * (count(*) OVER () - 1) AND is_churn IS NOT NULL
), bins AS (
    SELECT is_churn, count(*) AS class_rows, greatest(max(activity) - min(activity), 1) AS extent,
        min(activity) - if(min(activity) = max(activity), 0.5, 0) AS origin, unnest(range(1, 41))::INT AS bin_number
    FROM kept
    GROUP BY is_churn
)
SELECT bins.is_churn, bin_number,
    origin + extent * (bin_number - 1) / 40 AS lower_edge, origin + extent * bin_number / 40 AS upper_edge,
    count(activity) AS n_rows, count(activity) / class_rows / (extent / 40) AS density
FROM bins
LEFT JOIN kept ON kept.is_churn = bins.is_churn AND 40 * (activity - origin) >= extent * (bin_number - 1)
    AND (40 * (activity - origin) < extent * bin_number OR bin_number = 40)
GROUP BY bins.is_churn, bin_number, origin, extent, class_rows
