-- uses: session_rows
SELECT session_id, min(user_id) AS user_id, count(*) AS step_length, max(burst) AS peak_rows,
    first(action_time ORDER BY burst DESC, action_time) AS peak_start
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY session_id ORDER BY action_time
        RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING
    ) AS burst
    FROM session_rows
)
GROUP BY session_id
HAVING peak_rows >= 40
