SELECT r.cancel_reason, r.n_mentions, r.n_users, coalesce(t.theme, '') AS theme
FROM reason_counts r LEFT JOIN (
  SELECT cancel_reason, arg_max(theme, (coded_at, code_id)) AS theme FROM theme_codes WHERE theme IS NOT NULL GROUP BY cancel_reason
) t USING (cancel_reason) ORDER BY r.n_users DESC, r.cancel_reason
