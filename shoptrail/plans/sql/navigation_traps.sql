-- uses: click_edges, session_rows
WITH RECURSIVE reach(src, dst) AS (
    SELECT click_product_id, click_product_id FROM session_rows WHERE click_product_id IS NOT NULL
    UNION
    SELECT reach.src, edge.dst FROM reach JOIN click_edges AS edge ON edge.src = reach.dst
),
members AS MATERIALIZED (
    SELECT src AS product_id, min(dst) AS component_id, count(*) AS component_size
    FROM (FROM reach INTERSECT SELECT dst, src FROM reach)
    GROUP BY src
),
crossings AS MATERIALIZED (
    SELECT a.component_id AS out_of, b.component_id AS in_to
    FROM click_edges JOIN members AS a ON a.product_id = src JOIN members AS b ON b.product_id = dst
    WHERE out_of <> in_to
)
SELECT *, entries > 0 AND exits = 0 AS trap
FROM (
    SELECT *,
        (SELECT count(*) FROM crossings WHERE in_to = component_id) AS entries,
        (SELECT count(*) FROM crossings WHERE out_of = component_id) AS exits
    FROM members
)
