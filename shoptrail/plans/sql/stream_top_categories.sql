-- uses: top_categories
SELECT * FROM top_categories
