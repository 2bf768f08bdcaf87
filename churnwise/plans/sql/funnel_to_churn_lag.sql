SELECT CAST(floor(date_diff('day', f.first_funnel_week, c.churn_week) / 7.0) AS BIGINT) AS lag_weeks, CAST(count(*) AS BIGINT) AS users
FROM user_funnel f JOIN user_churn c USING (user_id)
WHERE f.first_funnel_week IS NOT NULL AND c.churn_week IS NOT NULL GROUP BY 1
