SELECT 'status_without_event' AS category, CAST(count(*) FILTER (WHERE weeks_churned > 0 AND n_churn_events = 0) AS BIGINT) AS users FROM user_level
UNION ALL SELECT 'event_without_status', CAST(count(*) FILTER (WHERE is_churned AND weeks_churned = 0) AS BIGINT) FROM user_level
