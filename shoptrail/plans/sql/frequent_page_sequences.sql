-- uses: paths
-- Each sequence is matched as early as it can be, and only frequent ones are extended.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT session_id, step, page_id,
        lag(step, 1, 0) OVER (PARTITION BY session_id, page_id ORDER BY step) AS seen_at
    FROM paths
),
matched(session_id, all_sessions, pages, reached) AS (
    SELECT session_id, count(*) OVER (), []::BIGINT[], 0::BIGINT FROM steps WHERE step = 1
    UNION ALL
    SELECT session_id, all_sessions, list_append(pages, page_id) AS extended, step
    FROM matched JOIN steps USING (session_id)
    WHERE len(pages) < 5 AND seen_at <= reached AND reached < step
    QUALIFY count(*) OVER (PARTITION BY extended) * 20 >= greatest(5 * 20, all_sessions)
)
SELECT pages, count(*) AS sessions, count(*) / all_sessions AS support
FROM matched
WHERE len(pages) > 1
GROUP BY pages, all_sessions
