SELECT * FROM user_visit_action WHERE date > '2019-08-01' AND date < '2019-09-30'
