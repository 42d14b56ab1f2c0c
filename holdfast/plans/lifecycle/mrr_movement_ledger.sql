WITH days AS (
    SELECT DISTINCT account_id, unnest([start_date, end_date]) AS day FROM subscriptions
), terms AS (
    SELECT account_id, day, mrr::VARCHAR::DECIMAL(18, 2) AS cents,
        start_date <= day AND (end_date IS NULL OR end_date > day) AS today,
        start_date < day AND (end_date IS NULL OR end_date >= day) AS yesterday,
        start_date < day AND (end_date IS NULL OR end_date > start_date) AS earlier
    FROM days JOIN subscriptions USING (account_id) WHERE day <= '2020-05-31'
), standing AS (
    SELECT account_id, day, bool_or(today) AS is_active, bool_or(yesterday) AS was_active, bool_or(earlier) AS is_known,
        coalesce(sum(cents) FILTER (yesterday), 0) AS old, coalesce(sum(cents) FILTER (today), 0) AS new
    FROM terms GROUP BY ALL
)
SELECT account_id, day AS movement_date,
    CASE WHEN NOT was_active THEN if(is_known, 'reactivation', 'new') WHEN NOT is_active THEN 'churn'
        WHEN new > old THEN 'upgrade' ELSE 'downsell' END AS movement,
    old::DOUBLE AS mrr_before, new::DOUBLE AS mrr_after, (new - old)::DOUBLE AS mrr_change
FROM standing WHERE is_active != was_active OR new != old
