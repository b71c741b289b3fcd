-- uses: products, product_mentions
SELECT product_id, product_name, status,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    count(DISTINCT user_id) FILTER (kind = 'pay') AS buyers,
    pay_count / nullif(click_count, 0) AS pays_per_click
FROM products LEFT JOIN product_mentions USING (product_id)
GROUP BY product_id, product_name, status
