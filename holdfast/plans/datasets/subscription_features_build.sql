WITH tiers(tier, first_digit, last_digit, plan_name, price, months, rebate) AS (
    VALUES (1, 0, 5, 'basic', 10, 1, 0.00), (2, 6, 8, 'plus', 20, 3, 0.05), (3, 9, 9, 'premium', 35, 6, 0.10)
), assigned AS (
    SELECT account_id, observation_date, held.tier, held.plan_name, held.price, billed.months, billed.rebate,
        abs(account_id::HUGEINT + (observation_date - DATE '2020-01-01')) % 7 AS gate,
        (gate = 0 AND held.tier < 3 AND engagement_percentile >= 0.9 AND negative_activity_share < 0.05)::INT AS up,
        (gate = 1 AND held.tier > 1 AND (engagement_percentile <= 0.1 OR negative_activity_share >= 0.1))::INT AS down
    FROM (${engagement_percentiles})
    JOIN tiers AS held ON abs(37 * account_id::HUGEINT) % 10 BETWEEN held.first_digit AND held.last_digit
    JOIN tiers AS billed ON abs(53 * account_id::HUGEINT) % 10 BETWEEN billed.first_digit AND billed.last_digit
)
SELECT now.account_id, now.observation_date, now.plan_name AS previous_plan, moved.plan_name AS current_plan,
    (moved.price * (1 - now.rebate))::DOUBLE AS current_mrr, now.months AS bill_period_months,
    now.rebate::DOUBLE AS discount, ((moved.price - now.price) * (1 - now.rebate))::DOUBLE AS mrr_change,
    now.up AS upgrade_flag, now.down AS downsell_flag,
    max(past.up) AS upgrade_last_90d, max(past.down) AS downsell_last_90d
FROM assigned AS now
JOIN tiers AS moved ON moved.tier = now.tier + now.up - now.down
JOIN assigned AS past ON past.account_id = now.account_id
    AND past.observation_date BETWEEN now.observation_date - 90 AND now.observation_date
GROUP BY ALL
