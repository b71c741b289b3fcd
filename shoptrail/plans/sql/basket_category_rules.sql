-- uses: basket_items
WITH items AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY category_id) AS total FROM basket_items
)
SELECT a.category_id, b.category_id AS other_category_id, count(*) AS baskets,
    baskets / a.all_baskets AS support, baskets / a.total AS confidence,
    confidence / (b.total / a.all_baskets) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.category_id <> b.category_id
GROUP BY a.category_id, b.category_id, a.all_baskets, a.total, b.total
HAVING baskets >= 5
