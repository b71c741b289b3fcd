WITH RECURSIVE seen AS (
    SELECT DISTINCT session_id, user_id FROM user_visit_action WHERE user_id <> -1
),
links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there
    FROM seen AS a JOIN seen AS b USING (session_id)
    WHERE session_id <> ''
),
reached(user_id, member) AS (
    SELECT user_id, user_id FROM seen
    UNION
    SELECT user_id, there FROM reached JOIN links ON here = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
