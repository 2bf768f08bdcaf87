SELECT CAST(count(*) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE is_churned) AS BIGINT) AS churned_users,
  count(*) FILTER (WHERE is_churned) / nullif(count(*), 0) AS churned_share,
  CAST(count(*) FILTER (WHERE churn_type = 'Active Churn') AS BIGINT) AS active_churn_users,
  CAST(count(*) FILTER (WHERE churn_type = 'Passive Churn') AS BIGINT) AS passive_churn_users,
  CAST(count(*) FILTER (WHERE entered_cancel_funnel) AS BIGINT) AS funnel_entrants,
  CAST(count(*) FILTER (WHERE funnel_abandoner) AS BIGINT) AS funnel_abandoners,
  CAST(count(*) FILTER (WHERE has_promo) AS BIGINT) AS promo_holders,
  CAST(count(*) FILTER (WHERE dq_negative_tenure) AS BIGINT) AS negative_tenure_users,
  CAST(count(*) FILTER (WHERE first_subscription_datetime IS NULL) AS BIGINT) AS missing_start_users,
  CAST(count(*) FILTER (WHERE audience_segment = 'TBD') AS BIGINT) AS tbd_segment_users,
  count(*) FILTER (WHERE audience_segment = 'TBD') / nullif(count(*), 0) AS tbd_segment_share
FROM user_level
