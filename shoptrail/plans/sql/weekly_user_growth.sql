-- uses: user_rows
WITH active AS (
    SELECT week, lag(week) OVER own AS earlier, lead(week) OVER own AS later
    FROM (SELECT DISTINCT user_id, week FROM user_rows)
    WINDOW own AS (PARTITION BY user_id ORDER BY week)
)
SELECT week, count(*) AS active_users, count(*) FILTER (earlier IS NULL) AS new_users,
    count(*) FILTER (earlier = week - 7) AS retained_users,
    count(*) FILTER (earlier < week - 7) AS returning_users,
    (
        SELECT count(*) FROM active AS past
        WHERE past.week = active.week - 7 AND past.later IS DISTINCT FROM active.week
    ) AS lapsed_users
FROM active
GROUP BY week
