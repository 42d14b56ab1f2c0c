SELECT account_id, period_start, last_event_time
FROM (${monthly_account_activity})
WHERE fell_silent AND period_start BETWEEN DATE '2020-02-01' AND DATE '2020-05-01'
