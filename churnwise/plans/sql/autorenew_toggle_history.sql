, t AS (
  SELECT user_id, date_week, row_seq, action_detail,
    lag(action_detail) OVER (PARTITION BY user_id ORDER BY date_week NULLS LAST, row_seq) AS prev
  FROM subs WHERE action IS NOT NULL AND user_id IS NOT NULL AND action_detail IN ('Auto renew on', 'Auto renew off')
)
SELECT user_id, CAST(count(*) AS BIGINT) AS toggles,
  CAST(count(*) FILTER (WHERE action_detail = 'Auto renew on') AS BIGINT) AS turned_on,
  CAST(count(*) FILTER (WHERE action_detail = 'Auto renew off') AS BIGINT) AS turned_off,
  CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> action_detail) AS BIGINT) AS flips,
  min(date_week) FILTER (WHERE action_detail = 'Auto renew off') AS first_off_week
FROM t GROUP BY user_id
