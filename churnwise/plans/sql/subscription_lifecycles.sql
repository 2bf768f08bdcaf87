, churn_weeks AS (
  SELECT user_id, date_week AS churn_week,
         first(action_detail ORDER BY row_seq) FILTER (WHERE action_detail IS NOT NULL) AS churn_type
  FROM subs WHERE action = 'Churn' AND user_id IS NOT NULL AND date_week IS NOT NULL GROUP BY ALL
), winbacks AS (
  SELECT w.user_id, w.date_week AS start_week, min(c.churn_week) AS churn_week
  FROM (SELECT DISTINCT user_id, date_week FROM subs WHERE action = 'Winback' AND date_week IS NOT NULL) w
  LEFT JOIN churn_weeks c ON c.user_id = w.user_id AND c.churn_week > w.date_week GROUP BY ALL
), next_start AS (
  SELECT c.user_id, c.churn_week AS after_churn, min(w.start_week) AS start_week
  FROM churn_weeks c JOIN winbacks w ON w.user_id = c.user_id AND w.start_week > c.churn_week GROUP BY ALL
), cycles AS (
  SELECT p.user_id, 1 AS lifecycle_no, p.first_week_seen AS start_week, c.churn_week
  FROM profile p LEFT JOIN churn c USING (user_id) WHERE p.first_week_seen IS NOT NULL
  UNION ALL
  SELECT c.user_id, c.lifecycle_no + 1, n.start_week, w.churn_week
  FROM cycles c JOIN next_start n ON n.user_id = c.user_id AND n.after_churn = c.churn_week
  JOIN winbacks w ON w.user_id = c.user_id AND w.start_week = n.start_week
), ended AS (
  SELECT c.*, t.churn_type, coalesce(c.churn_week, p.last_week_seen) AS last_week
  FROM cycles c JOIN profile p USING (user_id) LEFT JOIN churn_weeks t ON t.user_id = c.user_id AND t.churn_week = c.churn_week
)
SELECT user_id, lifecycle_no, start_week, churn_week, churn_type, last_week,
  CAST(last_week - start_week AS BIGINT) AS duration_days,
  (SELECT max(step_number) FROM cancel_funnel f WHERE f.user_id = l.user_id AND f.date_week BETWEEN l.start_week AND l.last_week) AS max_funnel_step,
  (SELECT avg(engaged_time_per_user) FROM eng e WHERE e.user_id = l.user_id AND e.date_week BETWEEN l.start_week AND l.last_week) AS engaged_time_avg
FROM ended l
