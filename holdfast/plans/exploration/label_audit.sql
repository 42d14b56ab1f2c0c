WITH spellings AS (
    SELECT is_churn, lower(regexp_replace(is_churn, '\A[\s\pZ]+|[\s\pZ]+\z', '', 'g')) AS word, count(*) AS n_rows
    FROM training_export
    GROUP BY is_churn
)
SELECT is_churn AS raw_label, n_rows, n_rows / sum(n_rows) OVER () AS row_share,
    CASE WHEN word IN ('t', 'true', '1') THEN 1 WHEN word IN ('f', 'false', '0') THEN 0 END AS lenient_label,
    CASE word WHEN 'yes' THEN 1 WHEN 'no' THEN 0 ELSE lenient_label END AS strict_label,
    strict_label IS NULL AS rejected
FROM spellings
