WITH closed AS (
    SELECT user_id, session_id FROM user_visit_action ANTI JOIN user_info USING (user_id)
    WHERE user_id <> -1
)
SELECT *,
    user_id IN (SELECT user_id FROM closed) AS of_account,
    user_id = -1
        AND coalesce(session_id, '') IN (SELECT session_id FROM closed WHERE session_id <> '')
        AS of_guest
FROM user_visit_action
