-- uses: described
SELECT *, click_product_id AS product_id, 'click' AS kind
FROM described WHERE click_product_id IS NOT NULL
UNION ALL SELECT *, unnest(order_product_ids), 'order' FROM described
UNION ALL SELECT *, unnest(pay_product_ids), 'pay' FROM described
