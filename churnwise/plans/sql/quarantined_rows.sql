SELECT 'churners' AS source_table, row_seq, CASE WHEN user_id IS NULL THEN 'null_user' ELSE 'null_week' END AS reason, user_id, date_week
FROM subs WHERE user_id IS NULL OR date_week IS NULL
UNION ALL SELECT 'cancel_funnel', row_seq, CASE WHEN user_id IS NULL THEN 'null_user' ELSE 'null_week' END, user_id, date_week
FROM cancel_funnel WHERE user_id IS NULL OR date_week IS NULL
