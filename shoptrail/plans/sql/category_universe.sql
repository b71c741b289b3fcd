-- uses: category_mentions
SELECT DISTINCT category_id FROM category_mentions
