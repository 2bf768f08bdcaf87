, d AS (
  SELECT user_id, count(DISTINCT start_ts) AS distinct_starts, min(start_ts) AS min_start, max(start_ts) AS max_start,
    count(*) FILTER (WHERE start_text IS NOT NULL AND start_ts IS NULL) AS unparsable_rows
  FROM subs WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT d.user_id, CAST(d.distinct_starts AS BIGINT) AS distinct_starts, d.min_start, d.max_start,
  p.first_subscription_datetime AS chosen_start, CAST(d.unparsable_rows AS BIGINT) AS unparsable_rows
FROM d JOIN profile p USING (user_id) WHERE d.distinct_starts >= 2
