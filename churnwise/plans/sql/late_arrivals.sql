, t AS (
  SELECT 'churners' AS table_name, date_week, loaded_at FROM subs
  UNION ALL SELECT 'metrics', date_week, loaded_at FROM eng
  UNION ALL SELECT 'cancel_funnel', date_week, loaded_at FROM cancel_funnel
)
SELECT table_name, date_week, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE loaded_at > CAST(date_week AS TIMESTAMP) + INTERVAL 14 DAY) AS BIGINT) AS late_rows,
  CAST(max(floor(date_diff('microsecond', CAST(date_week AS TIMESTAMP), loaded_at) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM t WHERE date_week IS NOT NULL GROUP BY 1, 2
