-- uses: product_mentions
SELECT o.user_id, o.action_time AS order_time, o.product_id, min(p.action_time) AS pay_time,
    date_diff('second', o.action_time, min(p.action_time)) AS wait_seconds
FROM (FROM product_mentions WHERE kind = 'order') AS o
LEFT JOIN (FROM product_mentions WHERE kind = 'pay') AS p
    ON p.user_id = o.user_id AND p.product_id = o.product_id
    AND p.action_time BETWEEN o.action_time AND o.action_time + INTERVAL 1 DAY
WHERE o.user_id IS NOT NULL AND o.action_time IS NOT NULL
GROUP BY o.user_id, o.action_time, o.product_id
