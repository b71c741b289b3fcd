-- uses: paths
WITH spelled AS (
    SELECT string_agg('<' || page_id || '>', '' ORDER BY step) AS path
    FROM paths
    GROUP BY session_id
),
counted AS (
    SELECT page::INT AS step, page AS page_id, count(path) AS sessions
    FROM range(1, 8) AS pages(page)
    LEFT JOIN spelled ON path LIKE '%<' || array_to_string(range(1, page + 1), '>%<') || '>%'
    GROUP BY page
)
SELECT *, sessions / nullif(lag(sessions) OVER (ORDER BY step), 0) AS step_rate,
    sessions / nullif(first(sessions) OVER (ORDER BY step), 0) AS overall_rate
FROM counted
