SELECT action, action_detail, CAST(count(*) AS BIGINT) AS n_rows FROM subs
WHERE action IS NOT NULL AND action_detail IS NOT NULL GROUP BY action, action_detail
