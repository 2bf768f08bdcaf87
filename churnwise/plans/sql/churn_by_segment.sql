SELECT audience_segment, CAST(count(*) AS BIGINT) AS users, CAST(count(*) FILTER (WHERE is_churned) AS BIGINT) AS churned_users,
  round_even(count(*) FILTER (WHERE is_churned) / count(*) * 1000, 0) / 1000 + 0.0 AS churn_rate,
  CAST(count(*) FILTER (WHERE churn_type = 'Active Churn') AS BIGINT) AS active_churn_users,
  CAST(count(*) FILTER (WHERE churn_type = 'Passive Churn') AS BIGINT) AS passive_churn_users
FROM user_level GROUP BY audience_segment
