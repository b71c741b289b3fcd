-- uses: user_rows
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_payment) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY payment_days) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY products_paid) - 1) // count(*) OVER ())::INT AS volume_score
FROM (
    SELECT user_id, max(action_time) AS last_payment, count(DISTINCT day) AS payment_days,
        sum(len(pay_product_ids))::BIGINT AS products_paid
    FROM user_rows
    WHERE is_payment
    GROUP BY user_id
)
