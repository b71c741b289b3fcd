-- uses: category_mentions
SELECT day, category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    sum(count(*) FILTER (logged >= '2019-09-16')) OVER (PARTITION BY day) > 0 AS refreshed
FROM category_mentions
WHERE day IS NOT NULL
GROUP BY day, category_id
