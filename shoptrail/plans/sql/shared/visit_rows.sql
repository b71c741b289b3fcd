-- uses: user_rows
SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY action_time)::BIGINT AS visit_no
FROM (
    SELECT *, coalesce(date_diff('second', lag(action_time) OVER own, action_time) > 1800, true)
        AS opens
    FROM user_rows
    WINDOW own AS (PARTITION BY user_id ORDER BY action_time)
)
