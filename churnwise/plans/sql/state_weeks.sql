SELECT row_seq, user_id, date_week, subscription_status, audience_segment, start_text AS first_subscription_datetime FROM state_kept
