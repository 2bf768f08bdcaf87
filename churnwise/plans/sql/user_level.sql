SELECT * FROM user_level
