, m AS (
  SELECT user_g_a__user_id AS user_id, user_g_a_week__date_week AS date_week, user_g_a_week__engaged_time_per_user AS e,
         user_g_a_week__pageviews AS p, user_g_a_week__quality_reads_per_article_pageviews AS q, loaded_at FROM metrics
), checks AS (
  SELECT 'churners' AS table_name, 'null_user' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS failing_rows, count(*) AS total_rows FROM subs
  UNION ALL SELECT 'churners', 'null_week', count(*) FILTER (WHERE date_week IS NULL), count(*) FROM subs
  UNION ALL SELECT 'churners', 'off_grid_week', count(*) FILTER (WHERE dayofweek(date_week) <> 1), count(*) FROM subs
  UNION ALL SELECT 'churners', 'bad_start', count(*) FILTER (WHERE start_text IS NOT NULL AND start_ts IS NULL), count(*) FROM subs
  UNION ALL SELECT 'churners', 'unknown_status', count(*) FILTER (WHERE subscription_status NOT IN ('Active', 'Churn')), count(*) FROM subs
  UNION ALL SELECT 'churners', 'unknown_action', count(*) FILTER (WHERE action NOT IN ('Churn', 'New', 'Renew', 'Auto-renew', 'Winback', 'Reactivation', 'Redeem', 'Refund', 'Migration')), count(*) FROM subs
  UNION ALL SELECT 'metrics', 'off_grid_week', count(*) FILTER (WHERE dayofweek(date_week) <> 1), count(*) FROM m
  UNION ALL SELECT 'metrics', 'missing_metric', count(*) FILTER (WHERE e IS NULL OR isnan(e) OR p IS NULL OR isnan(p) OR q IS NULL OR isnan(q)), count(*) FROM m
  UNION ALL SELECT 'metrics', 'repeated_row', coalesce(sum(n - 1), 0), coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM m GROUP BY user_id, date_week, e, p, q, loaded_at)
  UNION ALL SELECT 'cancel_funnel', 'null_user', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM cancel_funnel
  UNION ALL SELECT 'cancel_funnel', 'null_week', count(*) FILTER (WHERE date_week IS NULL), count(*) FROM cancel_funnel
  UNION ALL SELECT 'cancel_funnel', 'no_step_no_reason', count(*) FILTER (WHERE step_number IS NULL AND cancel_reason IS NULL), count(*) FROM cancel_funnel
  UNION ALL SELECT 'promo_codes', 'null_code', count(*) FILTER (WHERE promo_code IS NULL), count(*) FROM promo_codes
)
SELECT table_name, check_name, CAST(failing_rows AS BIGINT) AS failing_rows, CAST(total_rows AS BIGINT) AS total_rows FROM checks
