SELECT c.user_id, d.first_subscription_datetime, c.churn_week, c.tenure_days_at_churn
FROM user_churn c JOIN churn_days d USING (user_id) WHERE c.dq_negative_tenure
