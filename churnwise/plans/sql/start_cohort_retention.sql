, u AS (
  SELECT CAST(date_trunc('month', first_subscription_datetime) AS DATE) AS cohort_month,
    CASE WHEN churn_week IS NOT NULL THEN floor(greatest(tenure_days_at_churn, 0) / 30.44) END AS cm
  FROM churn_days WHERE first_subscription_datetime IS NOT NULL
), k AS (SELECT CAST(range AS INTEGER) AS k FROM range(36))
SELECT u.cohort_month, k.k, CAST(count(*) AS BIGINT) AS cohort_users, CAST(count(*) FILTER (WHERE u.cm <= k.k) AS BIGINT) AS churned_by_k,
  round_even((1 - count(*) FILTER (WHERE u.cm <= k.k) / count(*)) * 100000, 0) / 100000 + 0.0 AS retained_share
FROM u CROSS JOIN k GROUP BY u.cohort_month, k.k
