-- uses: category_ranking
SELECT 'top_' || k AS taskid, category_id AS categoryid, click_count AS clickcount,
    order_count AS ordercount, pay_count AS paycount
FROM category_ranking JOIN (VALUES (3), (10)) AS runs(k) ON rank <= k
