-- uses: legs, page_transition_matrix
SELECT step, from_page, legs.to_page,
    row_number() OVER (PARTITION BY step ORDER BY moves DESC, taken.to_page NULLS FIRST)::INT
        AS rank,
    taken.to_page AS went_to, moves, probability AS share
FROM legs JOIN page_transition_matrix AS taken USING (from_page)
WHERE taken.to_page IS NULL OR taken.to_page NOT IN (from_page, legs.to_page)
QUALIFY rank <= 3
