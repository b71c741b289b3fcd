-- uses: daily_category_backfill
WITH ranked AS (
    SELECT day,
        row_number() OVER (
            PARTITION BY day
            ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
        )::INT AS rank,
        category_id, click_count, order_count, pay_count
    FROM daily_category_backfill
)
SELECT today.*, yesterday.rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS yesterday
    ON yesterday.category_id = today.category_id AND yesterday.day = today.day - 1
WHERE today.rank <= 10
