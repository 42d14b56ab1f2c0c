-- The correlations between the metrics of the enclosing query's "scores".
SELECT a.metric AS metric_a, b.metric AS metric_b, nullif(corr(a.score, b.score), 'NaN') AS correlation
FROM scores AS a JOIN scores AS b USING (account_id, observation_date, is_churn)
GROUP BY ALL
