SELECT user_id, date_week, CAST(count(*) AS BIGINT) AS state_rows, first(subscription_status ORDER BY row_seq) AS kept_status
FROM subs WHERE action IS NULL AND user_id IS NOT NULL AND date_week IS NOT NULL
GROUP BY user_id, date_week HAVING count(DISTINCT subscription_status) >= 2
