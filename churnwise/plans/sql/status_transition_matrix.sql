, st AS (
  SELECT lag(subscription_status) OVER (PARTITION BY user_id ORDER BY date_week) AS from_status, subscription_status AS to_status
  FROM state_kept WHERE user_id IS NOT NULL AND date_week IS NOT NULL AND subscription_status IS NOT NULL
), pairs AS (SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions FROM st WHERE from_status IS NOT NULL GROUP BY 1, 2)
SELECT *, round_even(transitions / sum(transitions) OVER (PARTITION BY from_status) * 100000, 0) / 100000 + 0.0 AS share FROM pairs
