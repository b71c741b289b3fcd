-- uses: paths
SELECT page_id, count(*) AS views, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (step = 1) AS entries, count(*) FILTER (next_page IS NULL) AS exits,
    count(*) FILTER (step = 1 AND next_page IS NULL) AS bounces,
    avg(dwell) AS avg_dwell, median(dwell) AS median_dwell
FROM paths
GROUP BY page_id
