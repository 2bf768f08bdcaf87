, wb AS (
  SELECT c.user_id, c.churn_week, c.churn_type,
    (SELECT min(s.date_week) FROM subs s WHERE s.user_id = c.user_id AND s.action = 'Winback' AND s.date_week > c.churn_week) AS first_winback_week
  FROM user_churn c WHERE c.churn_week IS NOT NULL
)
SELECT user_id, churn_week, churn_type, first_winback_week IS NOT NULL AS won_back, first_winback_week,
  CAST(date_diff('day', churn_week, first_winback_week) AS BIGINT) AS days_to_winback FROM wb
