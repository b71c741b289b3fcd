-- uses: category_counts
SELECT category_id, order_count FROM category_counts WHERE order_count > 0
