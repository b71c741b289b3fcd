-- uses: category_counts
SELECT category_id, pay_count FROM category_counts WHERE pay_count > 0
