WITH clicked AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (
        SELECT DISTINCT user_id, click_product_id
        FROM user_visit_action
        WHERE user_id <> -1 AND click_product_id <> -1
    )
    QUALIFY size >= 5
)
SELECT a.user_id, b.user_id AS other_user_id, count(*) AS shared_products,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM clicked AS a JOIN clicked AS b USING (click_product_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.5
