SELECT tenure_bucket_at_churn,
  CAST(list_position(['0-3m', '3-6m', '6-9m', '9-11m', '11-12m', '~12m (renewal)', '12-13m', '13-18m', '18-24m', '24-36m', '36m+'], tenure_bucket_at_churn) AS INTEGER) AS bucket_order,
  churn_type, CAST(count(*) AS BIGINT) AS churned_users
FROM user_churn WHERE is_churned AND tenure_bucket_at_churn IS NOT NULL GROUP BY tenure_bucket_at_churn, churn_type
