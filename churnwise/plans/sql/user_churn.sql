SELECT * FROM user_churn
