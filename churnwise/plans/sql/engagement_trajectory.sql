SELECT c.is_churned, a.off AS weeks_before_ref, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT a.user_id) AS BIGINT) AS users,
  avg(a.engaged_time_per_user) AS engaged_time_avg, avg(a.pageviews) AS pageviews_avg
FROM aligned a JOIN user_churn c USING (user_id) GROUP BY 1, 2
