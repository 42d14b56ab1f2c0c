SELECT * FROM churn_history WHERE account_tenure BETWEEN 0 AND 1000
