, active AS (
  SELECT DISTINCT 'reader' AS kind, user_id, date_week FROM eng WHERE pageviews > 0
  UNION SELECT 'subscriber', user_id, date_week FROM state_kept WHERE subscription_status = 'Active'
  UNION SELECT 'funnel', user_id, date_week FROM cancel_funnel WHERE step_number IS NOT NULL
), periods AS (
  SELECT w, k FROM (SELECT date_week AS w FROM subs UNION SELECT date_week FROM eng UNION SELECT date_week FROM cancel_funnel),
                   (VALUES (1), (4), (13), (52)) AS lengths(k)
  WHERE w IS NOT NULL
)
SELECT w AS date_week, k AS weeks, count(DISTINCT user_id) FILTER (kind = 'reader') AS readers,
       count(DISTINCT user_id) FILTER (kind = 'subscriber') AS subscribers,
       count(DISTINCT user_id) FILTER (kind = 'funnel') AS funnel_users
FROM periods LEFT JOIN active ON date_week <= w AND date_week > w - 7 * k
GROUP BY w, k
