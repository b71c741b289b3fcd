-- uses: category_counts
SELECT *,
    row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)
        AS rank
FROM category_counts
