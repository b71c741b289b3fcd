-- uses: category_counts
SELECT 'nightly' AS taskid, category_id AS categoryid, click_count AS clickcount,
    order_count AS ordercount, pay_count AS paycount
FROM category_counts
