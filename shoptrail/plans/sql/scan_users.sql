SELECT * FROM user_info
