, keys AS (
  SELECT user_id, date_week FROM subs WHERE user_id IS NOT NULL AND date_week IS NOT NULL
  UNION SELECT user_id, date_week FROM eng WHERE user_id IS NOT NULL AND date_week IS NOT NULL
  UNION SELECT user_id, date_week FROM cancel_funnel WHERE user_id IS NOT NULL AND date_week IS NOT NULL
), ev AS (
  SELECT user_id, date_week, count(*) FILTER (WHERE action IS NOT NULL) AS events, count(*) FILTER (WHERE action = 'Churn') AS churn_events
  FROM subs GROUP BY 1, 2
), me AS (
  SELECT user_id, date_week, count(*) AS metric_rows, avg(engaged_time_per_user) AS engaged_time, avg(pageviews) AS pageviews FROM eng GROUP BY 1, 2
), fu AS (
  SELECT user_id, date_week, count(step_number) AS funnel_rows, max(step_number) AS max_step FROM cancel_funnel GROUP BY 1, 2
)
SELECT k.user_id, k.date_week, s.subscription_status AS status, CAST(coalesce(ev.events, 0) AS BIGINT) AS events,
  CAST(coalesce(ev.churn_events, 0) AS BIGINT) AS churn_events, CAST(coalesce(me.metric_rows, 0) AS BIGINT) AS metric_rows,
  me.engaged_time, me.pageviews, CAST(coalesce(fu.funnel_rows, 0) AS BIGINT) AS funnel_rows, fu.max_step
FROM keys k JOIN profile p USING (user_id)
LEFT JOIN state_kept s ON s.user_id = k.user_id AND s.date_week = k.date_week
LEFT JOIN ev ON ev.user_id = k.user_id AND ev.date_week = k.date_week
LEFT JOIN me ON me.user_id = k.user_id AND me.date_week = k.date_week
LEFT JOIN fu ON fu.user_id = k.user_id AND fu.date_week = k.date_week
