, labels(tenure_bucket_at_churn, bucket_order) AS (
  VALUES ('0-3m', 1), ('3-6m', 2), ('6-9m', 3), ('9-11m', 4), ('11-12m', 5), ('~12m (renewal)', 6),
         ('12-13m', 7), ('13-18m', 8), ('18-24m', 9), ('24-36m', 10), ('36m+', 11)
)
SELECT l.tenure_bucket_at_churn, CAST(l.bucket_order AS INTEGER) AS bucket_order, CAST(coalesce(c.n, 0) AS BIGINT) AS churned_users
FROM labels l LEFT JOIN (
  SELECT tenure_bucket_at_churn, count(*) AS n FROM user_churn WHERE is_churned GROUP BY 1
) c USING (tenure_bucket_at_churn) ORDER BY l.bucket_order
