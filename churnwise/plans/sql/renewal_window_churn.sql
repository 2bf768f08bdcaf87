SELECT last_autorenew_state, CAST(count(*) AS BIGINT) AS churned_users,
  CAST(count(*) FILTER (WHERE tenure_bucket_at_churn = '~12m (renewal)') AS BIGINT) AS renewal_window_churners,
  round_even(count(*) FILTER (WHERE tenure_bucket_at_churn = '~12m (renewal)') / count(*) * 1000, 0) / 1000 + 0.0 AS renewal_share
FROM user_level WHERE is_churned GROUP BY last_autorenew_state
