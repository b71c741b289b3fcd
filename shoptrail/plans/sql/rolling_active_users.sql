-- uses: user_rows
WITH active AS (
    SELECT DISTINCT user_id, day AS seen, min(day) OVER (PARTITION BY user_id) AS first_seen
    FROM user_rows
)
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS users_1d,
    count(DISTINCT user_id) FILTER (day - seen < 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d,
    count(*) FILTER (first_seen = day) AS new_users, users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT day FROM user_rows) JOIN active ON seen BETWEEN day - 29 AND day
GROUP BY day
