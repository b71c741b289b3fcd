SELECT * FROM user_visit_action
