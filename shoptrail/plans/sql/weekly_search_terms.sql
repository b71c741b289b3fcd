-- uses: described
WITH weekly AS (
    SELECT week, term, count(*) AS searches, count(DISTINCT nullif(session_id, '')) AS sessions
    FROM described
    WHERE week IS NOT NULL AND term IS NOT NULL
    GROUP BY ALL
)
SELECT now.week,
    row_number() OVER (PARTITION BY now.week ORDER BY now.searches DESC, now.term)::INT AS rank,
    now.term, now.searches, now.sessions, coalesce(past.searches, 0) AS previous_searches
FROM weekly AS now LEFT JOIN weekly AS past ON past.term = now.term AND past.week = now.week - 7
QUALIFY rank <= 20
