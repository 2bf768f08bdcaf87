SELECT * FROM user_funnel
