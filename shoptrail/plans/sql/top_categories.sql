-- uses: category_ranking
SELECT rank::INT AS rank, * EXCLUDE (rank) FROM category_ranking WHERE rank <= 10
