, d AS (
  SELECT user_id, count(DISTINCT audience_segment) AS segments,
    last(audience_segment ORDER BY date_week NULLS LAST, row_seq) FILTER (WHERE audience_segment IS NOT NULL) AS latest_segment
  FROM subs WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT d.user_id, CAST(d.segments AS BIGINT) AS segments, p.audience_segment AS first_segment, d.latest_segment
FROM d JOIN profile p USING (user_id) WHERE d.segments >= 2
