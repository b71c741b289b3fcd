WITH clicked AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS total
    FROM (
        SELECT DISTINCT session_id, click_product_id AS product_id
        FROM user_visit_action
        WHERE session_id <> '' AND click_product_id <> -1
    )
)
SELECT a.product_id,
    row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS rank,
    b.product_id AS other_product_id, count(*) AS shared_sessions,
    count(*) / sqrt(a.total * b.total) AS similarity
FROM clicked AS a JOIN clicked AS b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.total, b.total
HAVING count(*) >= 2
QUALIFY rank <= 10
