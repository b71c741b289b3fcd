-- uses: category_mentions
SELECT category_id, kind FROM category_mentions
