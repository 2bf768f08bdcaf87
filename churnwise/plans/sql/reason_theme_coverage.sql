, th AS (
  SELECT cancel_reason, arg_max(theme, (coded_at, code_id)) AS theme FROM theme_codes WHERE theme IS NOT NULL GROUP BY cancel_reason
), r AS (
  SELECT c.cancel_reason, c.user_id, coalesce(th.theme, '') AS theme FROM cancel_funnel c LEFT JOIN th USING (cancel_reason)
  WHERE c.cancel_reason IS NOT NULL
)
SELECT theme, CAST(count(DISTINCT cancel_reason) AS BIGINT) AS distinct_reasons, CAST(count(*) AS BIGINT) AS mentions,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM r GROUP BY theme
