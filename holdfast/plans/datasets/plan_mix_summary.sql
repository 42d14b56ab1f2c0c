SELECT dimension, category, count(*) AS n_observations, count(DISTINCT account_id) AS n_accounts,
    ((sum((1000 * current_mrr)::BIGINT) // count(*) + 5) // 10) / 100 AS avg_mrr,
    sum(upgrade_flag)::BIGINT AS n_upgrades, sum(downsell_flag)::BIGINT AS n_downsells
FROM (SELECT * REPLACE (bill_period_months::VARCHAR AS bill_period_months) FROM (${subscription_features_build}))
UNPIVOT (category FOR dimension IN (current_plan, bill_period_months))
GROUP BY dimension, category
