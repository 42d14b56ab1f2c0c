-- The Sundays on which metrics are measured.
SELECT metric_time, metric_time::DATE AS metric_date
FROM generate_series(TIMESTAMP '2020-02-02', TIMESTAMP '2020-05-10', INTERVAL 7 DAY) AS weeks(metric_time)
