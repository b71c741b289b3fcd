-- uses: session_rows, click_edges
WITH RECURSIVE clicked AS (
    SELECT click_product_id AS product_id, count(DISTINCT session_id) AS sessions
    FROM session_rows
    WHERE click_product_id IS NOT NULL
    GROUP BY ALL
),
routes(product_id, distance, source_id) USING KEY (product_id) AS (
    (SELECT product_id, 0, product_id FROM clicked ORDER BY sessions DESC, product_id LIMIT 10)
    UNION ALL
    SELECT dst, min(distance) + 1, min(source_id)
    FROM routes JOIN click_edges ON src = product_id
    WHERE dst NOT IN (SELECT product_id FROM recurring.routes)
    GROUP BY dst
)
SELECT product_id, distance, source_id FROM clicked LEFT JOIN routes USING (product_id)
