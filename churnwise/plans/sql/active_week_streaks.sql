, aw AS (
  SELECT DISTINCT user_id, date_week FROM eng WHERE date_week IS NOT NULL AND pageviews > 0
), gaps AS (
  SELECT user_id, date_week, date_week - lag(date_week) OVER (PARTITION BY user_id ORDER BY date_week) AS gap FROM aw
), isl AS (
  SELECT user_id, date_week, count(*) FILTER (WHERE gap IS DISTINCT FROM 7) OVER (PARTITION BY user_id ORDER BY date_week) AS g FROM gaps
), runs AS (SELECT user_id, g, count(*) AS n, max(date_week) AS last FROM isl GROUP BY user_id, g)
SELECT user_id, CAST(sum(n) AS BIGINT) AS active_weeks, CAST(count(*) AS BIGINT) AS streaks, CAST(max(n) AS BIGINT) AS longest_streak,
  max(last) AS last_active_week FROM runs GROUP BY user_id
