SELECT * FROM user_lookback
