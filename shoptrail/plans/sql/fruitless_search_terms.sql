-- uses: session_rows
SELECT row_number() OVER (ORDER BY count(*) FILTER (fruitless) DESC, term)::INT AS rank, term,
    count(*) AS sessions, count(*) FILTER (fruitless) AS fruitless_sessions,
    fruitless_sessions / sessions AS fruitless_share
FROM (
    SELECT search.term, count(click.session_id) = 0 AS fruitless
    FROM session_rows AS search
    LEFT JOIN (FROM session_rows WHERE click_category_id IS NOT NULL) AS click
        ON click.session_id = search.session_id
        AND click.action_time BETWEEN search.action_time AND search.action_time + INTERVAL 5 MINUTES
    WHERE search.term IS NOT NULL
    GROUP BY search.term, search.session_id
)
GROUP BY term
QUALIFY rank <= 100
