SELECT min(nullif(date, '')) AS date, * EXCLUDE (date), count(*) AS copies
FROM user_visit_action
GROUP BY ALL
