-- Every account that acted in the month up to the first of a month, and whether it was silent in the next.
WITH acted AS (
    SELECT first_day::DATE AS first_day, account_id, max(event_time) AS last_event_time
    FROM generate_series(DATE '2020-01-01', DATE '2020-06-01', INTERVAL 1 MONTH) AS months(first_day)
    JOIN account_events ON event_time > first_day - INTERVAL 1 MONTH AND event_time <= first_day
    GROUP BY ALL
)
SELECT was.first_day AS period_start, was.account_id, was.last_event_time, now.account_id IS NULL AS fell_silent
FROM acted AS was
LEFT JOIN acted AS now ON now.account_id = was.account_id AND now.first_day = was.first_day + INTERVAL 1 MONTH
