SELECT user_id, audience_segment, first_subscription_datetime, first_week_seen, last_week_seen, weeks_active, weeks_churned FROM user_profile
