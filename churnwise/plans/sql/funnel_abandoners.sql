SELECT u.user_id, u.max_funnel_step, u.n_funnel_entries, f.last_funnel_week, u.cancel_reason, u.engagement_tier, u.promo_family
FROM user_level u JOIN user_funnel f USING (user_id) WHERE u.funnel_abandoner
