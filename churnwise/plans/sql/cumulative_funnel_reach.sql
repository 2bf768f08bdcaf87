, ms AS (
  SELECT user_id, max(step_number) AS m FROM cancel_funnel WHERE user_id IS NOT NULL AND step_number IS NOT NULL GROUP BY user_id
), steps AS (SELECT DISTINCT step_number FROM cancel_funnel WHERE step_number IS NOT NULL)
SELECT s.step_number, CAST((SELECT count(*) FROM ms WHERE ms.m >= s.step_number) AS BIGINT) AS users_at_or_beyond,
  round_even((SELECT count(*) FROM ms WHERE ms.m >= s.step_number) / nullif((SELECT count(*) FROM ms), 0) * 1000, 0) / 1000 + 0.0 AS share_of_entrants
FROM steps s ORDER BY s.step_number
