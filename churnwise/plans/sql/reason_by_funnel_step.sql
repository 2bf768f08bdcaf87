SELECT step_number, cancel_reason, CAST(count(*) AS BIGINT) AS mentions, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM cancel_funnel WHERE step_number IS NOT NULL AND cancel_reason IS NOT NULL GROUP BY 1, 2
