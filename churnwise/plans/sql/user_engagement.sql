SELECT * FROM user_engagement
