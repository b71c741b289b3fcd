-- uses: order_payment_matching, user_rows
SELECT user_id, order_time, product_id, order_time + INTERVAL 30 MINUTES AS deadline
FROM order_payment_matching
WHERE (pay_time IS NULL OR pay_time > deadline)
    AND deadline <= (SELECT max(action_time) FROM user_rows)
