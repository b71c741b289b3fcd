-- uses: category_counts
SELECT category_id, click_count FROM category_counts WHERE click_count > 0
