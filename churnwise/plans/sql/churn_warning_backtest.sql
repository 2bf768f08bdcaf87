, latest AS (SELECT max(date_week) AS week FROM subs
), drops AS (
  SELECT s.user_id, s.date_week, avg(e.engaged_time_per_user) FILTER (WHERE e.off BETWEEN 1 AND 4) AS recent,
         avg(e.engaged_time_per_user) FILTER (WHERE e.off BETWEEN 9 AND 12) AS prior
  FROM state_kept s, LATERAL (
    SELECT e.engaged_time_per_user, round_even((s.date_week - e.date_week) / 7.0, 0) AS off FROM eng e WHERE e.user_id = s.user_id) e
  GROUP BY ALL
), signs AS (
  SELECT 'funnel_step_3' AS signal, user_id, date_week FROM cancel_funnel WHERE step_number >= 3
  UNION SELECT 'auto_renew_off', user_id, date_week FROM subs WHERE action IS NOT NULL AND action_detail = 'Auto renew off'
  UNION SELECT 'engagement_drop', user_id, date_week FROM drops WHERE prior > 0 AND round_even((recent / prior - 1) * 1000, 0) / 1000 <= -0.5
), warned AS (
  SELECT s.signal, s.user_id, s.date_week <= l.week - 84 AS judged, c.churn_week - s.date_week AS lead, coalesce(lead <= 84, false) AS followed
  FROM signs s JOIN user_churn c USING (user_id), latest l
  WHERE s.date_week IS NOT NULL AND (c.churn_week IS NULL OR s.date_week < c.churn_week)
), caught AS (
  SELECT signal, count(*) AS caught_churners, median(lead) AS median_lead_days
  FROM (SELECT signal, user_id, max(lead) AS lead FROM warned WHERE followed GROUP BY ALL) GROUP BY signal
), counts AS (
  SELECT signal, count(*) FILTER (WHERE judged) AS alarms, count(*) FILTER (WHERE judged AND followed) AS followed FROM warned GROUP BY signal
)
SELECT signal, coalesce(alarms, 0) AS alarms, coalesce(followed, 0) AS followed,
  round_even(followed / nullif(alarms, 0) * 1000, 0) / 1000 AS precision, coalesce(caught_churners, 0) AS caught_churners,
  round_even(coalesce(caught_churners, 0) / nullif((SELECT count(*) FROM user_churn WHERE is_churned), 0) * 1000, 0) / 1000 AS recall,
  CAST(median_lead_days AS DOUBLE) AS median_lead_days
FROM (VALUES ('funnel_step_3'), ('auto_renew_off'), ('engagement_drop')) s(signal) LEFT JOIN counts USING (signal) LEFT JOIN caught USING (signal)
