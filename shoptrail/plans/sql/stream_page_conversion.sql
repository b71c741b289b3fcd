-- uses: paths, legs
SELECT * EXCLUDE (views), coalesce(lag(hop_count) OVER (ORDER BY step), views) AS base_count,
    hop_count / nullif(base_count, 0) AS rate
FROM (
    SELECT legs.step, from_page, to_page, count(*) FILTER (next_page = to_page) AS hop_count,
        count(page_id) AS views
    FROM legs LEFT JOIN paths ON page_id = from_page
    GROUP BY ALL
)
