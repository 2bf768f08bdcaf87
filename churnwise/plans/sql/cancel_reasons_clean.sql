SELECT cancel_reason, n_mentions, n_users, '' AS theme FROM reason_counts ORDER BY n_users DESC, cancel_reason
