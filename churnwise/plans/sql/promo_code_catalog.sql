, fp AS (
  SELECT user_id, first(promo_code ORDER BY row_seq) AS code FROM promo_codes GROUP BY user_id
), cat AS (
  SELECT lower(promo_code) AS code_lower, count(DISTINCT promo_code) AS spellings, count(*) AS rows, count(DISTINCT user_id) AS users
  FROM promo_codes WHERE promo_code IS NOT NULL GROUP BY 1
)
SELECT c.code_lower,
  CASE WHEN c.code_lower LIKE '%winback%' OR c.code_lower LIKE '%return2us%' OR starts_with(c.code_lower, 'wb') THEN 'Winback'
       WHEN c.code_lower LIKE '%jan%' THEN 'January campaign'
       WHEN c.code_lower LIKE '%summersale%' OR c.code_lower LIKE '%singlesday%' OR c.code_lower LIKE '%cybermonday%' OR c.code_lower LIKE '%happy%' THEN 'Seasonal sale'
       WHEN c.code_lower LIKE '%renew%' OR c.code_lower LIKE '%retain%' OR c.code_lower LIKE '%preorder%' THEN 'Renewal / retention'
       ELSE 'Other campaign' END AS promo_family,
  CAST(c.spellings AS BIGINT) AS spellings, CAST(c.rows AS BIGINT) AS rows, CAST(c.users AS BIGINT) AS users,
  CAST((SELECT count(*) FROM fp WHERE lower(fp.code) = c.code_lower) AS BIGINT) AS first_code_users
FROM cat c
