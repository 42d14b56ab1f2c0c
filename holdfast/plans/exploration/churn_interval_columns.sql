-- A select list that describes a group of churn_history rows: its churn rate with the 95% Wilson interval.
count(*) AS n_observations, count(*) FILTER (is_churn) AS n_churn, n_churn / n_observations AS churn_rate,
if(n_churn = 0, 0, (2 * n_churn + z * z - z * sqrt(z * z + 4 * n_churn * (1 - churn_rate)))
    / (2 * (n_observations + z * z))) AS lo_conf,
if(churn_rate = 1, 1, (2 * n_churn + z * z + z * sqrt(z * z + 4 * n_churn * (1 - churn_rate)))
    / (2 * (n_observations + z * z))) AS hi_conf,
churn_rate - lo_conf AS lo_int, hi_conf - churn_rate AS hi_int,
n_observations / (SELECT count(*) FROM churn_history) AS row_share
