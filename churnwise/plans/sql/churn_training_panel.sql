, rows_of AS (
  SELECT user_id, date_week FROM state_kept
  WHERE user_id IS NOT NULL AND date_week IS NOT NULL AND subscription_status = 'Active'
), reading AS (
  SELECT r.user_id, r.date_week,
         avg(engaged_time_per_user) FILTER (WHERE off BETWEEN 1 AND 4) AS engaged_time_last4w,
         avg(engaged_time_per_user) FILTER (WHERE off BETWEEN 9 AND 12) AS engaged_time_prior4w,
         avg(pageviews) FILTER (WHERE off BETWEEN 1 AND 4) AS pageviews_last4w
  FROM (SELECT r.*, e.engaged_time_per_user, e.pageviews, round_even((r.date_week - e.date_week) / 7.0, 0) AS off
        FROM rows_of r JOIN eng e ON e.user_id = r.user_id AND e.date_week < r.date_week) r GROUP BY ALL
), switches AS (
  SELECT r.user_id, r.date_week, last(s.action_detail ORDER BY s.date_week, s.row_seq) AS last_autorenew_state
  FROM rows_of r JOIN subs s ON s.user_id = r.user_id AND s.date_week < r.date_week
  WHERE s.action IS NOT NULL AND s.action_detail IN ('Auto renew on', 'Auto renew off') GROUP BY ALL
), steps AS (
  SELECT r.user_id, r.date_week, max(f.step_number) AS max_funnel_step
  FROM rows_of r JOIN cancel_funnel f ON f.user_id = r.user_id AND f.date_week < r.date_week AND f.date_week >= r.date_week - 84
  GROUP BY ALL
), churns AS (
  SELECT r.user_id, r.date_week, count(DISTINCT s.date_week) FILTER (WHERE s.date_week < r.date_week) AS past,
         bool_or(s.date_week > r.date_week AND s.date_week <= r.date_week + 28) AS followed
  FROM rows_of r JOIN subs s ON s.user_id = r.user_id AND s.action = 'Churn' GROUP BY ALL
)
SELECT user_id, date_week, engaged_time_last4w, engaged_time_prior4w, pageviews_last4w, last_autorenew_state,
  coalesce(max_funnel_step, 0) AS max_funnel_step, coalesce(past, 0) AS past_churn_weeks,
  CASE WHEN followed THEN true WHEN date_week + 28 <= (SELECT max(date_week) FROM subs) THEN false END AS churned_next_4w
FROM rows_of LEFT JOIN reading USING (user_id, date_week) LEFT JOIN switches USING (user_id, date_week)
LEFT JOIN steps USING (user_id, date_week) LEFT JOIN churns USING (user_id, date_week)
