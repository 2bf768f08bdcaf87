-- Shared building blocks for the DuckDB statements of the churn tables.
-- The export tables are views under their own names, with the export prefixes.
WITH RECURSIVE subs AS (
  SELECT row_seq,
         user_g_a__user_id AS user_id,
         user_g_a_week__date_week AS date_week,
         user_g_a_week__subscription_status AS subscription_status,
         user_g_a__audience_segment AS audience_segment,
         user_g_a__first_subscription_datetime AS start_text,
         CASE WHEN regexp_full_match(regexp_replace(user_g_a__first_subscription_datetime, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                                     '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
              THEN TRY_CAST(regexp_replace(user_g_a__first_subscription_datetime, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP)
         END AS start_ts,
         user_g_a_week__action AS action,
         user_g_a_week__action_detail AS action_detail,
         loaded_at
  FROM churners
), eng AS (
  SELECT user_g_a__user_id AS user_id,
         user_g_a_week__date_week AS date_week,
         CASE WHEN NOT isnan(user_g_a_week__engaged_time_per_user) THEN user_g_a_week__engaged_time_per_user END AS engaged_time_per_user,
         CASE WHEN NOT isnan(user_g_a_week__pageviews) THEN user_g_a_week__pageviews END AS pageviews,
         CASE WHEN NOT isnan(user_g_a_week__quality_reads_per_article_pageviews)
              THEN user_g_a_week__quality_reads_per_article_pageviews END AS quality_reads_per_article_pageviews,
         loaded_at
  FROM metrics
), state_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date_week ORDER BY row_seq) AS rn
    FROM subs WHERE action IS NULL
  ) WHERE rn = 1
), profile AS (
  SELECT user_id,
         first(audience_segment ORDER BY date_week NULLS LAST, row_seq) FILTER (WHERE audience_segment IS NOT NULL) AS audience_segment,
         first(start_ts ORDER BY date_week NULLS LAST, row_seq) FILTER (WHERE start_ts IS NOT NULL) AS first_subscription_datetime,
         min(date_week) AS first_week_seen,
         max(date_week) AS last_week_seen
  FROM subs WHERE user_id IS NOT NULL GROUP BY user_id
), status_weeks AS (
  SELECT user_id,
         count(*) FILTER (WHERE subscription_status = 'Active' AND date_week IS NOT NULL) AS weeks_active,
         count(*) FILTER (WHERE subscription_status = 'Churn' AND date_week IS NOT NULL) AS weeks_churned
  FROM state_kept WHERE user_id IS NOT NULL GROUP BY user_id
), user_profile AS (
  SELECT p.*, CAST(coalesce(s.weeks_active, 0) AS BIGINT) AS weeks_active,
         CAST(coalesce(s.weeks_churned, 0) AS BIGINT) AS weeks_churned
  FROM profile p LEFT JOIN status_weeks s USING (user_id)
), churn AS (
  SELECT user_id, min(date_week) AS churn_week,
         first(action_detail ORDER BY date_week NULLS LAST, row_seq) FILTER (WHERE action_detail IS NOT NULL) AS churn_type,
         count(*) AS n_churn_events
  FROM subs WHERE action = 'Churn' AND user_id IS NOT NULL GROUP BY user_id
), churn_days AS (
  SELECT p.user_id, p.first_subscription_datetime, p.last_week_seen, c.churn_week, c.churn_type,
         CAST(coalesce(c.n_churn_events, 0) AS BIGINT) AS n_churn_events,
         CAST(floor(date_diff('microsecond', p.first_subscription_datetime, CAST(c.churn_week AS TIMESTAMP)) / 86400000000.0) AS BIGINT)
           AS tenure_days_at_churn
  FROM user_profile p LEFT JOIN churn c USING (user_id)
), user_churn AS (
  SELECT user_id, churn_week IS NOT NULL AS is_churned, churn_week, churn_type, n_churn_events, tenure_days_at_churn,
         round_even(tenure_days_at_churn / 30.44 * 10, 0) / 10 + 0.0 AS tenure_months_at_churn,
         CASE WHEN tenure_days_at_churn <= 90 THEN '0-3m' WHEN tenure_days_at_churn <= 180 THEN '3-6m'
              WHEN tenure_days_at_churn <= 270 THEN '6-9m' WHEN tenure_days_at_churn <= 330 THEN '9-11m'
              WHEN tenure_days_at_churn <= 360 THEN '11-12m' WHEN tenure_days_at_churn <= 375 THEN '~12m (renewal)'
              WHEN tenure_days_at_churn <= 400 THEN '12-13m' WHEN tenure_days_at_churn <= 550 THEN '13-18m'
              WHEN tenure_days_at_churn <= 730 THEN '18-24m' WHEN tenure_days_at_churn <= 1100 THEN '24-36m'
              WHEN tenure_days_at_churn > 1100 THEN '36m+' END AS tenure_bucket_at_churn,
         coalesce(tenure_days_at_churn < 0, false) AS dq_negative_tenure
  FROM churn_days
), lifecycle AS (
  SELECT user_id,
         count(date_week) FILTER (WHERE action = 'New') AS "n_New",
         count(date_week) FILTER (WHERE action = 'Renew') AS "n_Renew",
         count(date_week) FILTER (WHERE action = 'Auto-renew') AS "n_Auto-renew",
         count(date_week) FILTER (WHERE action = 'Winback') AS "n_Winback",
         count(date_week) FILTER (WHERE action = 'Reactivation') AS "n_Reactivation",
         count(date_week) FILTER (WHERE action = 'Redeem') AS "n_Redeem",
         count(date_week) FILTER (WHERE action = 'Refund') AS "n_Refund",
         count(date_week) FILTER (WHERE action = 'Migration') AS "n_Migration",
         last(action_detail ORDER BY date_week NULLS LAST, row_seq)
           FILTER (WHERE action_detail IN ('Auto renew on', 'Auto renew off')) AS last_autorenew_state
  FROM subs WHERE action IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
), user_promo AS (
  SELECT p.user_id, f.promo_code IS NOT NULL AS has_promo, f.promo_code,
         CASE WHEN f.promo_code IS NULL THEN 'No promo recorded'
              WHEN lower(f.promo_code) LIKE '%winback%' OR lower(f.promo_code) LIKE '%return2us%'
                   OR starts_with(lower(f.promo_code), 'wb') THEN 'Winback'
              WHEN lower(f.promo_code) LIKE '%jan%' THEN 'January campaign'
              WHEN lower(f.promo_code) LIKE '%summersale%' OR lower(f.promo_code) LIKE '%singlesday%'
                   OR lower(f.promo_code) LIKE '%cybermonday%' OR lower(f.promo_code) LIKE '%happy%' THEN 'Seasonal sale'
              WHEN lower(f.promo_code) LIKE '%renew%' OR lower(f.promo_code) LIKE '%retain%'
                   OR lower(f.promo_code) LIKE '%preorder%' THEN 'Renewal / retention'
              ELSE 'Other campaign' END AS promo_family
  FROM profile p LEFT JOIN (
    SELECT user_id, first(promo_code ORDER BY row_seq) AS promo_code FROM (
      SELECT user_id, row_seq, promo_code FROM promo_codes) GROUP BY user_id
  ) f USING (user_id)
), funnel_stats AS (
  SELECT user_id,
         max(step_number) AS max_funnel_step,
         count(*) FILTER (WHERE step_number IS NOT NULL) AS n_funnel_entries,
         min(date_week) FILTER (WHERE step_number IS NOT NULL) AS first_funnel_week,
         max(date_week) FILTER (WHERE step_number IS NOT NULL) AS last_funnel_week,
         last(cancel_reason ORDER BY date_week NULLS LAST, row_seq) FILTER (WHERE cancel_reason IS NOT NULL) AS cancel_reason
  FROM cancel_funnel WHERE user_id IS NOT NULL GROUP BY user_id
), user_funnel AS (
  SELECT c.user_id, f.max_funnel_step IS NOT NULL AS entered_cancel_funnel, f.max_funnel_step,
         CAST(coalesce(f.n_funnel_entries, 0) AS BIGINT) AS n_funnel_entries,
         f.first_funnel_week, f.last_funnel_week,
         f.max_funnel_step IS NOT NULL AND NOT c.is_churned AS funnel_abandoner,
         f.cancel_reason IS NOT NULL AS gave_reason, f.cancel_reason
  FROM user_churn c LEFT JOIN funnel_stats f USING (user_id)
), refs AS (
  SELECT user_id, coalesce(churn_week, last_week_seen) AS ref_week FROM churn_days
), aligned AS (
  SELECT e.*, r.ref_week, CAST(round_even(date_diff('day', e.date_week, r.ref_week) / 7.0, 0) AS BIGINT) AS off
  FROM eng e JOIN refs r USING (user_id) WHERE e.date_week IS NOT NULL
), bands AS (
  SELECT user_id,
         avg(engaged_time_per_user) FILTER (WHERE off BETWEEN 1 AND 4) AS engaged_time_last4w,
         avg(pageviews) FILTER (WHERE off BETWEEN 1 AND 4) AS pageviews_last4w,
         avg(quality_reads_per_article_pageviews) FILTER (WHERE off BETWEEN 1 AND 4) AS quality_read_last4w,
         nullif(count(*) FILTER (WHERE off BETWEEN 1 AND 4), 0) AS weeks_with_data_last4w,
         avg(engaged_time_per_user) FILTER (WHERE off BETWEEN 9 AND 12) AS engaged_time_prior4w,
         avg(pageviews) FILTER (WHERE off BETWEEN 9 AND 12) AS pageviews_prior4w,
         avg(quality_reads_per_article_pageviews) FILTER (WHERE off BETWEEN 9 AND 12) AS quality_read_prior4w,
         nullif(count(*) FILTER (WHERE off BETWEEN 9 AND 12), 0) AS weeks_with_data_prior4w
  FROM aligned GROUP BY user_id
), user_lookback AS (
  SELECT r.user_id, r.ref_week, b.engaged_time_last4w, b.pageviews_last4w, b.quality_read_last4w,
         CAST(b.weeks_with_data_last4w AS BIGINT) AS weeks_with_data_last4w,
         b.engaged_time_prior4w, b.pageviews_prior4w, b.quality_read_prior4w,
         CAST(b.weeks_with_data_prior4w AS BIGINT) AS weeks_with_data_prior4w,
         round_even((b.engaged_time_last4w - b.engaged_time_prior4w) * 10, 0) / 10 + 0.0 AS engaged_time_delta,
         CASE WHEN b.engaged_time_prior4w > 0
              THEN round_even((b.engaged_time_last4w / b.engaged_time_prior4w - 1) * 1000, 0) / 1000 + 0.0 END
           AS engaged_time_change_pct
  FROM refs r LEFT JOIN bands b USING (user_id)
), overall AS (
  SELECT user_id,
         avg(engaged_time_per_user) AS engaged_time_avg,
         avg(pageviews) AS pageviews_avg,
         avg(quality_reads_per_article_pageviews) AS quality_read_avg,
         CAST(count(*) FILTER (WHERE pageviews > 0) AS BIGINT) AS weeks_with_any_pageview,
         CAST(count(date_week) AS BIGINT) AS weeks_observed
  FROM eng WHERE user_id IN (SELECT user_id FROM profile) GROUP BY user_id
), edges AS (
  SELECT CAST(count(engaged_time_avg) AS BIGINT) AS users,
         quantile_cont(engaged_time_avg, 0.25) AS q25,
         quantile_cont(engaged_time_avg, 0.5) AS q50,
         quantile_cont(engaged_time_avg, 0.75) AS q75
  FROM overall
), user_engagement AS (
  SELECT p.user_id, o.engaged_time_avg, o.pageviews_avg, o.quality_read_avg,
         o.weeks_with_any_pageview, o.weeks_observed,
         round_even(o.weeks_with_any_pageview / nullif(o.weeks_observed, 0) * 1000, 0) / 1000 + 0.0 AS active_week_rate,
         CASE WHEN o.engaged_time_avg <= e.q25 THEN 'Q1 lowest' WHEN o.engaged_time_avg <= e.q50 THEN 'Q2'
              WHEN o.engaged_time_avg <= e.q75 THEN 'Q3' WHEN o.engaged_time_avg IS NOT NULL THEN 'Q4 highest' END
           AS engagement_tier
  FROM profile p LEFT JOIN overall o USING (user_id) CROSS JOIN edges e
), user_level AS (
  SELECT p.user_id, p.audience_segment,
         strftime(p.first_subscription_datetime, '%Y-%m-%d') AS first_subscription_datetime,
         strftime(p.first_week_seen, '%Y-%m-%d') AS first_week_seen,
         strftime(p.last_week_seen, '%Y-%m-%d') AS last_week_seen,
         p.weeks_active, p.weeks_churned,
         c.is_churned, strftime(c.churn_week, '%Y-%m-%d') AS churn_week, c.churn_type, c.n_churn_events,
         c.tenure_days_at_churn, c.tenure_months_at_churn, c.tenure_bucket_at_churn,
         CAST(coalesce(l."n_New", 0) AS BIGINT) AS "n_New", CAST(coalesce(l."n_Renew", 0) AS BIGINT) AS "n_Renew",
         CAST(coalesce(l."n_Auto-renew", 0) AS BIGINT) AS "n_Auto-renew",
         CAST(coalesce(l."n_Winback", 0) AS BIGINT) AS "n_Winback",
         CAST(coalesce(l."n_Reactivation", 0) AS BIGINT) AS "n_Reactivation",
         CAST(coalesce(l."n_Redeem", 0) AS BIGINT) AS "n_Redeem", CAST(coalesce(l."n_Refund", 0) AS BIGINT) AS "n_Refund",
         CAST(coalesce(l."n_Migration", 0) AS BIGINT) AS "n_Migration", l.last_autorenew_state,
         pr.has_promo, pr.promo_code, pr.promo_family,
         f.entered_cancel_funnel, f.max_funnel_step, f.n_funnel_entries, f.funnel_abandoner, f.gave_reason, f.cancel_reason,
         e.engaged_time_avg, e.pageviews_avg, e.quality_read_avg, e.weeks_with_any_pageview, e.weeks_observed,
         e.active_week_rate, e.engagement_tier,
         b.engaged_time_last4w, b.engaged_time_prior4w, b.engaged_time_delta, b.engaged_time_change_pct,
         b.pageviews_last4w, b.pageviews_prior4w, b.quality_read_last4w, b.quality_read_prior4w,
         c.dq_negative_tenure
  FROM user_profile p
  JOIN user_churn c USING (user_id)
  LEFT JOIN lifecycle l USING (user_id)
  JOIN user_promo pr USING (user_id)
  JOIN user_funnel f USING (user_id)
  JOIN user_engagement e USING (user_id)
  JOIN user_lookback b USING (user_id)
), reason_counts AS (
  SELECT cancel_reason, CAST(count(*) AS BIGINT) AS n_mentions, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users
  FROM cancel_funnel WHERE cancel_reason IS NOT NULL GROUP BY cancel_reason
)
, wk_state AS (
  SELECT date_week, count(*) FILTER (WHERE subscription_status = 'Active') AS users_active,
         count(*) FILTER (WHERE subscription_status = 'Churn') AS users_in_churned_state
  FROM state_kept WHERE date_week IS NOT NULL AND subscription_status IS NOT NULL GROUP BY date_week
), wk_events AS (
  SELECT date_week,
    count(*) FILTER (WHERE action = 'Auto-renew') AS "ev_Auto-renew", count(*) FILTER (WHERE action = 'Churn') AS "ev_Churn",
    count(*) FILTER (WHERE action = 'Migration') AS "ev_Migration", count(*) FILTER (WHERE action = 'New') AS "ev_New",
    count(*) FILTER (WHERE action = 'Reactivation') AS "ev_Reactivation", count(*) FILTER (WHERE action = 'Redeem') AS "ev_Redeem",
    count(*) FILTER (WHERE action = 'Refund') AS "ev_Refund", count(*) FILTER (WHERE action = 'Renew') AS "ev_Renew",
    count(*) FILTER (WHERE action = 'Winback') AS "ev_Winback",
    count(*) FILTER (WHERE action = 'Churn' AND action_detail = 'Active Churn') AS "Active Churn",
    count(*) FILTER (WHERE action = 'Churn' AND action_detail = 'Passive Churn') AS "Passive Churn"
  FROM subs WHERE action IS NOT NULL AND date_week IS NOT NULL GROUP BY date_week
), wk_funnel AS (
  SELECT date_week, count(DISTINCT user_id) AS funnel_users FROM cancel_funnel
  WHERE step_number IS NOT NULL AND date_week IS NOT NULL GROUP BY date_week
), wk_met AS (
  SELECT date_week, avg(engaged_time_per_user) AS engaged_time_avg, avg(pageviews) AS pageviews_avg,
         avg(quality_reads_per_article_pageviews) AS quality_read_avg
  FROM eng WHERE date_week IS NOT NULL GROUP BY date_week
), weeks AS (
  SELECT date_week FROM wk_state UNION SELECT date_week FROM wk_events UNION SELECT date_week FROM wk_funnel
  UNION SELECT date_week FROM wk_met
), wk AS (
  SELECT w.date_week,
    CAST(coalesce(s.users_active, 0) AS BIGINT) AS users_active, CAST(coalesce(s.users_in_churned_state, 0) AS BIGINT) AS users_in_churned_state,
    CAST(coalesce(e."ev_Auto-renew", 0) AS BIGINT) AS "ev_Auto-renew", CAST(coalesce(e."ev_Churn", 0) AS BIGINT) AS "ev_Churn",
    CAST(coalesce(e."ev_Migration", 0) AS BIGINT) AS "ev_Migration", CAST(coalesce(e."ev_New", 0) AS BIGINT) AS "ev_New",
    CAST(coalesce(e."ev_Reactivation", 0) AS BIGINT) AS "ev_Reactivation", CAST(coalesce(e."ev_Redeem", 0) AS BIGINT) AS "ev_Redeem",
    CAST(coalesce(e."ev_Refund", 0) AS BIGINT) AS "ev_Refund", CAST(coalesce(e."ev_Renew", 0) AS BIGINT) AS "ev_Renew",
    CAST(coalesce(e."ev_Winback", 0) AS BIGINT) AS "ev_Winback",
    CAST(coalesce(e."Active Churn", 0) AS BIGINT) AS "Active Churn", CAST(coalesce(e."Passive Churn", 0) AS BIGINT) AS "Passive Churn",
    CAST(coalesce(f.funnel_users, 0) AS BIGINT) AS funnel_users,
    coalesce(m.engaged_time_avg, 0.0) AS engaged_time_avg, coalesce(m.pageviews_avg, 0.0) AS pageviews_avg,
    coalesce(m.quality_read_avg, 0.0) AS quality_read_avg
  FROM weeks w LEFT JOIN wk_state s USING (date_week) LEFT JOIN wk_events e USING (date_week)
  LEFT JOIN wk_funnel f USING (date_week) LEFT JOIN wk_met m USING (date_week)
), weekly AS (
  SELECT *, round_even("ev_Churn" / nullif(users_active, 0) * 100000, 0) / 100000 + 0.0 AS weekly_churn_rate
FROM wk
)
