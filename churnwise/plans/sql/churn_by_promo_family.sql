SELECT promo_family, CAST(count(*) AS BIGINT) AS users,
  round_even(avg(CASE WHEN is_churned THEN 1.0 ELSE 0.0 END) * 1000, 0) / 1000 + 0.0 AS churn_rate
FROM user_level GROUP BY promo_family ORDER BY users DESC, promo_family
