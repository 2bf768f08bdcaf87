, months AS (
  SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month
  FROM (SELECT loaded_at FROM subs UNION ALL SELECT loaded_at FROM eng)
), batches AS (
  SELECT load_month, load_month + INTERVAL 1 MONTH AS upto, lag(load_month) OVER (ORDER BY load_month) AS previous FROM months
), known AS (
  SELECT user_id, min(loaded_at) AS since FROM subs WHERE user_id IS NOT NULL GROUP BY user_id
), means AS (
  SELECT load_month, previous, user_id, avg(engaged_time_per_user) AS mean
  FROM batches JOIN eng ON eng.loaded_at < upto JOIN known USING (user_id)
  WHERE since < upto GROUP BY load_month, previous, user_id
), by_month AS (
  SELECT load_month, count(mean) AS users, quantile_cont(mean, 0.25) AS q25, quantile_cont(mean, 0.5) AS q50,
         quantile_cont(mean, 0.75) AS q75
  FROM months LEFT JOIN means USING (load_month) GROUP BY load_month
), tiers AS (
  SELECT load_month, previous, user_id, CASE WHEN mean <= q25 THEN 1 WHEN mean <= q50 THEN 2 WHEN mean <= q75 THEN 3 ELSE 4 END AS tier
  FROM means JOIN by_month USING (load_month) WHERE mean IS NOT NULL
), moved AS (
  SELECT a.load_month, count(*) AS moved_users FROM tiers a
  JOIN tiers b ON b.load_month = a.previous AND b.user_id = a.user_id AND b.tier <> a.tier GROUP BY a.load_month
)
SELECT load_month, users, q25, q50, q75, coalesce(moved_users, 0) AS moved_users FROM by_month LEFT JOIN moved USING (load_month)
