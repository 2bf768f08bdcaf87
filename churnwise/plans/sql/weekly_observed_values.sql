, counted AS (
  SELECT date_week, 'status' AS kind, subscription_status AS value FROM state_kept
  UNION ALL SELECT date_week, 'action', action FROM subs WHERE action IS NOT NULL
  UNION ALL SELECT date_week, 'churn_type', action_detail FROM subs WHERE action = 'Churn'
), counts AS (
  SELECT date_week, kind, value, count(*) AS n FROM counted WHERE date_week IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), all_weeks AS (
  SELECT date_week FROM counts UNION SELECT date_week FROM eng WHERE date_week IS NOT NULL
  UNION SELECT date_week FROM cancel_funnel WHERE date_week IS NOT NULL AND step_number IS NOT NULL
)
SELECT date_week, kind, value, CAST(coalesce(n, 0) AS BIGINT) AS n_rows
FROM all_weeks CROSS JOIN (SELECT DISTINCT kind, value FROM counts) LEFT JOIN counts USING (date_week, kind, value)
