SELECT b.user_id, c.is_churned, b.engaged_time_last4w, b.engaged_time_prior4w, b.engaged_time_change_pct
FROM user_lookback b JOIN user_churn c USING (user_id) WHERE b.engaged_time_change_pct <= -0.5
