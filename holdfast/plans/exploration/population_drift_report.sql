WITH sides AS (
    SELECT false AS is_new, * EXCLUDE (account_id, observation_date, is_churn) FROM churn_history
    UNION ALL
    SELECT true, * EXCLUDE (account_id, observation_date, unfriend_per_newfriend_scaled, unfriend_28day_avg_84day_obs)
    FROM current_customers
    -- A row of neither side, so that every feature is listed even if both tables are empty.
    UNION ALL BY NAME SELECT NULL AS is_new
), numbers AS (
    FROM (SELECT * EXCLUDE (channel, country) FROM sides)
    UNPIVOT INCLUDE NULLS (amount FOR feature IN (* EXCLUDE is_new))
), histories AS (
    SELECT feature, list_distinct([ordered[(len(ordered) * k + 9) // 10] FOR k IN range(1, 10)]) AS cuts,
        ordered[1] AS lowest, ordered[-1] AS highest
    FROM (SELECT feature, list(amount ORDER BY amount) AS ordered FROM numbers
          WHERE NOT is_new AND amount IS NOT NULL GROUP BY feature)
), binned AS (
    SELECT feature, is_new, if(amount IS NULL, NULL, coalesce(len([c FOR c IN cuts IF c < amount]), 0))::VARCHAR AS bin,
        (amount BETWEEN lowest AND highest) IS NOT TRUE AS is_outside
    FROM numbers LEFT JOIN histories USING (feature)
    UNION ALL
    SELECT feature, is_new, bin, bool_and(is_new) OVER (PARTITION BY feature, bin)
    FROM (SELECT is_new, channel, country FROM sides) UNPIVOT INCLUDE NULLS (bin FOR feature IN (channel, country))
), bins AS (
    SELECT feature, bin, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
        count(bin) FILTER (is_new AND is_outside) AS n_outside
    FROM binned GROUP BY feature, bin
), shares AS (
    SELECT *, greatest(n_old / all_old, 0.0001) AS h, greatest(n_new / all_new, 0.0001) AS c
    FROM bins, (SELECT count(*) AS all_old FROM churn_history), (SELECT count(*) AS all_new FROM current_customers)
), gaps AS (
    SELECT feature, abs(
        count(*) FILTER (is_new) OVER upto / nullif(count(*) FILTER (is_new) OVER whole, 0)
        - count(*) FILTER (NOT is_new) OVER upto / nullif(count(*) FILTER (NOT is_new) OVER whole, 0)) AS gap
    FROM numbers WHERE amount IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY amount)
)
SELECT feature, sum(if(all_old * all_new > 0, (c - h) * ln(c / h), NULL)) AS psi, max(widest) AS ks_distance,
    sum(n_outside)::BIGINT AS n_unseen, sum(if(bin IS NULL, n_old, 0))::BIGINT AS history_nulls,
    sum(if(bin IS NULL, n_new, 0))::BIGINT AS current_nulls
FROM shares LEFT JOIN (SELECT feature, max(gap) AS widest FROM gaps GROUP BY feature) USING (feature) GROUP BY feature
