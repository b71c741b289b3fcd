SELECT DISTINCT * EXCLUDE (date) FROM user_visit_action
