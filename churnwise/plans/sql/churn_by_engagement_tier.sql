SELECT engagement_tier,
  CAST(CASE engagement_tier WHEN 'Q1 lowest' THEN 1 WHEN 'Q2' THEN 2 WHEN 'Q3' THEN 3 WHEN 'Q4 highest' THEN 4 END AS INTEGER) AS tier_order,
  CAST(count(*) AS BIGINT) AS users, CAST(count(*) FILTER (WHERE is_churned) AS BIGINT) AS churned_users, round_even(count(*) FILTER (WHERE is_churned) / count(*) * 1000, 0) / 1000 + 0.0 AS churn_rate
FROM user_level GROUP BY engagement_tier
