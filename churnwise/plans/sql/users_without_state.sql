SELECT p.user_id, CAST((SELECT count(*) FROM subs s WHERE s.user_id = p.user_id AND s.action IS NOT NULL) AS BIGINT) AS event_rows,
  p.first_week_seen, p.last_week_seen
FROM profile p WHERE NOT EXISTS (SELECT 1 FROM subs s WHERE s.user_id = p.user_id AND s.action IS NULL AND s.date_week IS NOT NULL)
