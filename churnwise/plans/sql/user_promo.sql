SELECT * FROM user_promo
