SELECT a.date_week, CAST(sum(b."ev_Churn") AS BIGINT) AS churn_events_4w, CAST(sum(b.users_active) AS BIGINT) AS active_4w,
  round_even(sum(b."ev_Churn") / nullif(sum(b.users_active), 0) * 100000, 0) / 100000 + 0.0 AS rolling_churn_rate
FROM weekly a JOIN weekly b ON b.date_week > a.date_week - INTERVAL 28 DAY AND b.date_week <= a.date_week
GROUP BY a.date_week ORDER BY a.date_week
