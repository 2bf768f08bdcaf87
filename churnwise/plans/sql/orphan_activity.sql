, known AS (SELECT DISTINCT user_id FROM subs WHERE user_id IS NOT NULL)
SELECT 'metrics' AS table_name, CAST(count(DISTINCT user_id) AS BIGINT) AS orphan_users, CAST(count(*) AS BIGINT) AS orphan_rows
FROM eng WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known)
UNION ALL SELECT 'cancel_funnel', count(DISTINCT user_id), count(*) FROM cancel_funnel WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known)
UNION ALL SELECT 'promo_codes', count(DISTINCT user_id), count(*) FROM promo_codes WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known)
