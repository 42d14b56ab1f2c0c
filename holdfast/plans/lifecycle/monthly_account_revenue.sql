-- Every account that is subscribed on the first of a month, with its revenue then and a month later.
WITH standing AS (
    SELECT first_day::DATE AS first_day, account_id, sum(mrr) AS mrr
    FROM generate_series(DATE '2020-01-01', DATE '2020-06-01', INTERVAL 1 MONTH) AS months(first_day)
    JOIN subscriptions ON start_date <= first_day AND coalesce(end_date > first_day, true)
    GROUP BY ALL
)
SELECT was.first_day AS period_start, was.account_id, was.mrr AS mrr_before, now.mrr AS mrr_after,
    now.account_id IS NULL AS has_left
FROM standing AS was
LEFT JOIN standing AS now ON now.account_id = was.account_id AND now.first_day = was.first_day + INTERVAL 1 MONTH
