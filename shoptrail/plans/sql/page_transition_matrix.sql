-- uses: paths
SELECT page_id AS from_page, next_page AS to_page, count(*) AS moves,
    count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS probability
FROM paths
GROUP BY page_id, next_page
