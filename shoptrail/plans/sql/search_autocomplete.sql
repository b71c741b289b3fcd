-- uses: described
SELECT typed, row_number() OVER (PARTITION BY typed ORDER BY sessions DESC, term)::INT AS rank,
    term, sessions
FROM (
    SELECT unnest([left(term, size) FOR size IN range(1, length(term) + 1)]) AS typed, *
    FROM (
        SELECT term, count(DISTINCT session_id) AS sessions
        FROM described
        WHERE term IS NOT NULL AND session_id <> ''
        GROUP BY term
    )
    WHERE sessions >= 2
)
QUALIFY rank <= 10
