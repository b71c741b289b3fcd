-- uses: paths
SELECT row_number() OVER (ORDER BY sessions DESC, occurrences DESC, pages)::INT AS rank, *
FROM (
    SELECT pages, count(DISTINCT session_id) AS sessions, count(*) AS occurrences
    FROM (
        SELECT session_id, list(page_id) OVER (
            PARTITION BY session_id ORDER BY step ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
        ) AS pages
        FROM paths
        WHERE page_id IS DISTINCT FROM next_page
    )
    WHERE len(pages) = 4
    GROUP BY pages
)
QUALIFY rank <= 100
