, m AS (
  SELECT CAST(date_trunc('month', date_week) AS DATE) AS month, count(*) FILTER (WHERE action = 'Churn') AS churn_events
  FROM subs WHERE date_week IS NOT NULL GROUP BY 1
), f AS (
  SELECT CAST(date_trunc('month', churn_week) AS DATE) AS month, count(*) AS n FROM user_churn WHERE churn_week IS NOT NULL GROUP BY 1
), a AS (
  SELECT CAST(date_trunc('month', date_week) AS DATE) AS month, count(DISTINCT user_id) AS n
  FROM state_kept WHERE date_week IS NOT NULL AND subscription_status = 'Active' GROUP BY 1
)
SELECT m.month, CAST(m.churn_events AS BIGINT) AS churn_events, CAST(coalesce(f.n, 0) AS BIGINT) AS first_churners,
  CAST(coalesce(a.n, 0) AS BIGINT) AS active_users,
  round_even(coalesce(f.n, 0) / nullif(coalesce(a.n, 0), 0) * 100000, 0) / 100000 + 0.0 AS churn_rate
FROM m LEFT JOIN f USING (month) LEFT JOIN a USING (month) ORDER BY m.month
