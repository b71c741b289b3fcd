-- uses: user_rows
WITH active AS (
    SELECT DISTINCT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM user_rows
),
calendar AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users,
        unnest(range(((SELECT max(week) FROM active) - cohort_week) // 7 + 1))::INT AS weeks_later
    FROM active
    GROUP BY cohort_week
)
SELECT calendar.cohort_week, weeks_later, cohort_users, count(user_id) AS active_users,
    count(user_id) / cohort_users AS retention
FROM calendar
LEFT JOIN active
    ON active.cohort_week = calendar.cohort_week AND week = calendar.cohort_week + 7 * weeks_later
GROUP BY calendar.cohort_week, weeks_later, cohort_users
