, p AS (
  SELECT user_id, list_sort(list(DISTINCT step_number)) AS steps FROM cancel_funnel
  WHERE user_id IS NOT NULL AND step_number IS NOT NULL GROUP BY user_id
)
SELECT steps, CAST(count(*) AS BIGINT) AS users FROM p GROUP BY steps
