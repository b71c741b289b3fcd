-- uses: basket_items
WITH RECURSIVE items AS MATERIALIZED (FROM basket_items),
held(basket, all_baskets, category_ids) AS (
    SELECT DISTINCT basket, all_baskets, []::BIGINT[] FROM items
    UNION ALL
    SELECT basket, all_baskets, list_append(category_ids, category_id) AS extended
    FROM held JOIN items USING (basket, all_baskets)
    WHERE category_id > coalesce(category_ids[-1], -1)
    QUALIFY count(*) OVER (PARTITION BY extended) * 200 >= greatest(5 * 200, all_baskets)
)
SELECT category_ids, count(*) AS baskets, count(*) / all_baskets AS support
FROM held
WHERE len(category_ids) > 0
GROUP BY category_ids, all_baskets
