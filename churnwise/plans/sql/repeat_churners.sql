, cw AS (
  SELECT user_id, count(DISTINCT date_week) AS churn_weeks, min(date_week) AS first_churn_week, max(date_week) AS last_churn_week
  FROM subs WHERE action = 'Churn' AND user_id IS NOT NULL AND date_week IS NOT NULL GROUP BY user_id
)
SELECT c.user_id, CAST(c.churn_weeks AS BIGINT) AS churn_weeks, c.first_churn_week, c.last_churn_week,
  CAST((SELECT count(*) FROM subs s WHERE s.user_id = c.user_id AND s.action = 'Winback'
        AND s.date_week > c.first_churn_week AND s.date_week < c.last_churn_week) AS BIGINT) AS winbacks_between
FROM cw c WHERE c.churn_weeks >= 2
