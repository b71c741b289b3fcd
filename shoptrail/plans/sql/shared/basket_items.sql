-- uses: actions
SELECT basket, all_baskets, unnest(list_distinct(order_category_ids)) AS category_id
FROM (
    SELECT row_number() OVER () AS basket, count(*) OVER () AS all_baskets, order_category_ids
    FROM actions
    WHERE len(order_category_ids) > 0
)
