, st AS (
  SELECT user_id, date_week, subscription_status,
    row_number() OVER (PARTITION BY user_id ORDER BY date_week) - row_number() OVER (PARTITION BY user_id, subscription_status ORDER BY date_week) AS g
  FROM state_kept WHERE user_id IS NOT NULL AND date_week IS NOT NULL AND subscription_status IS NOT NULL
), sp AS (
  SELECT user_id, subscription_status AS status, min(date_week) AS first_week, max(date_week) AS last_week, CAST(count(*) AS BIGINT) AS weeks
  FROM st GROUP BY user_id, subscription_status, g
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY first_week) AS INTEGER) AS spell_no, status, first_week, last_week, weeks FROM sp
