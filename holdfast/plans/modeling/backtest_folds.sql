WITH complete AS MATERIALIZED (
    SELECT observation_date AS day, is_churn FROM (${shaped_measures})
    GROUP BY account_id, observation_date, is_churn
    HAVING count(amount) = count(*)
), blocks AS (
    SELECT fold::INT AS fold, min(day) AS test_start, max(day) AS test_end
    FROM (
        SELECT day, ntile(5) OVER (ORDER BY day) AS fold FROM (SELECT DISTINCT day FROM complete ORDER BY day OFFSET 1)
    )
    GROUP BY fold
)
SELECT fold, if(count(DISTINCT is_churn) FILTER (day < test_start) = 2, 'ok', 'skipped_train_one_class') AS status,
    min(day) AS train_start, max(day) FILTER (day < test_start) AS train_end,
    count(*) FILTER (day < test_start) AS train_rows, count(*) FILTER (day < test_start AND is_churn) AS train_churns,
    test_start, test_end,
    count(*) FILTER (day >= test_start) AS test_rows, count(*) FILTER (day >= test_start AND is_churn) AS test_churns
FROM blocks JOIN complete ON day <= test_end
GROUP BY fold, test_start, test_end
