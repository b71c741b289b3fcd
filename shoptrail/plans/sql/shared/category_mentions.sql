-- uses: described
SELECT *, click_category_id AS category_id, 'click' AS kind
FROM described WHERE click_category_id IS NOT NULL
UNION ALL SELECT *, unnest(order_category_ids), 'order' FROM described
UNION ALL SELECT *, unnest(pay_category_ids), 'pay' FROM described
