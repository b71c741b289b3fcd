-- uses: session_rows
SELECT term, row_number() OVER (PARTITION BY term ORDER BY sessions DESC, next_term)::INT AS rank,
    next_term, sessions
FROM (
    SELECT term, next_term, count(DISTINCT session_id) AS sessions
    FROM (
        SELECT *, lead(term) OVER (PARTITION BY session_id ORDER BY action_time, term) AS next_term
        FROM session_rows
        WHERE term IS NOT NULL
    )
    WHERE term <> next_term
    GROUP BY ALL
)
WHERE sessions >= 2
QUALIFY rank <= 3
