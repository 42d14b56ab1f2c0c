SELECT model_name, top_pct, count(*) FILTER (listed) AS customers_targeted,
    count(*) FILTER (listed AND is_churn = 1) AS churners_found, churners_found / customers_targeted AS precision_rate,
    churners_found / nullif(sum(is_churn), 0) AS recall, precision_rate / nullif(avg(is_churn), 0) AS lift
FROM (
    SELECT *, 100 * (risk_rank - 1) < n * top_pct AS listed
    FROM (SELECT *, unnest([5, 10, 20]) AS top_pct FROM (${ranked_risk_scores}))
)
GROUP BY model_name, top_pct
