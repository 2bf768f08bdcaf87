SELECT e.date_week, s.subscription_status, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT e.user_id) AS BIGINT) AS users,
  avg(e.engaged_time_per_user) AS engaged_time_avg, avg(e.pageviews) AS pageviews_avg
FROM eng e JOIN state_kept s ON s.user_id = e.user_id AND s.date_week = e.date_week
WHERE e.date_week IS NOT NULL AND s.subscription_status IS NOT NULL GROUP BY 1, 2
