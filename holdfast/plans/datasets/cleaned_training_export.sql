-- The training file with its label as 1, 0 or null, and with unknown countries filled in.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(is_churn, '(?i)[\s\pZ]*(t|true|1)[\s\pZ]*') THEN 1
         WHEN regexp_full_match(is_churn, '(?i)[\s\pZ]*(f|false|0)[\s\pZ]*') THEN 0 END AS is_churn,
    coalesce(country, 'Unknown') AS country
)
FROM training_export
