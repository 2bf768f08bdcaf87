, wb AS (
  SELECT c.user_id, c.churn_week, c.churn_type,
    (SELECT min(s.date_week) FROM subs s WHERE s.user_id = c.user_id AND s.action = 'Winback' AND s.date_week > c.churn_week) AS fw
  FROM user_churn c WHERE c.churn_week IS NOT NULL
)
SELECT churn_type, CAST(count(*) AS BIGINT) AS churned_users, CAST(count(fw) AS BIGINT) AS won_back_users,
  round_even(count(fw) / count(*) * 1000, 0) / 1000 + 0.0 AS winback_rate,
  CAST(median(date_diff('day', churn_week, fw)) AS DOUBLE) AS median_days_to_winback
FROM wb GROUP BY churn_type
