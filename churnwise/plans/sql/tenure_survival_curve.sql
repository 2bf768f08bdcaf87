, tt AS (
  SELECT d.user_id, d.churn_week IS NOT NULL AS ev,
    CASE WHEN d.churn_week IS NOT NULL THEN greatest(d.tenure_days_at_churn, 0)
         ELSE greatest(CAST(floor(date_diff('microsecond', d.first_subscription_datetime, CAST(d.last_week_seen AS TIMESTAMP)) / 86400000000.0) AS BIGINT), 0) END AS t
  FROM churn_days d WHERE d.first_subscription_datetime IS NOT NULL
), h AS (SELECT t, count(*) AS n, count(*) FILTER (WHERE ev) AS d FROM tt WHERE t IS NOT NULL GROUP BY t),
r AS (SELECT t, d, sum(n) OVER (ORDER BY t DESC) AS at_risk FROM h)
SELECT CAST(t AS BIGINT) AS tenure_days, CAST(at_risk AS BIGINT) AS at_risk, CAST(d AS BIGINT) AS churned,
  product(1 - d / at_risk) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM r WHERE d > 0 ORDER BY t
