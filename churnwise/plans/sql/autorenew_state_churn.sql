SELECT last_autorenew_state, CAST(count(*) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE is_churned) AS BIGINT) AS churned_users, round_even(count(*) FILTER (WHERE is_churned) / count(*) * 1000, 0) / 1000 + 0.0 AS churn_rate
FROM user_level GROUP BY last_autorenew_state
