SELECT 'churners' AS source, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM subs
UNION ALL SELECT 'metrics', count(*), count(DISTINCT user_id) FROM eng
UNION ALL SELECT 'cancel_funnel', count(*), count(DISTINCT user_id) FROM cancel_funnel
UNION ALL SELECT 'promo_codes', count(*), count(DISTINCT user_id) FROM promo_codes
UNION ALL SELECT 'state_rows', count(*), count(DISTINCT user_id) FROM state_kept
UNION ALL SELECT 'event_rows', count(*), count(DISTINCT user_id) FROM subs WHERE action IS NOT NULL
