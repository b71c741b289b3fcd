-- uses: paths, legs, session_rollup
SELECT * EXCLUDE (views),
    coalesce(lag(hop_count) OVER (PARTITION BY day ORDER BY step), views) AS base_count,
    hop_count / nullif(base_count, 0) AS rate
FROM (
    SELECT start_time::DATE AS day, legs.step, from_page, to_page,
        count(*) FILTER (page_id = from_page AND next_page = to_page) AS hop_count,
        count(*) FILTER (page_id = from_page) AS views
    FROM paths JOIN session_rollup USING (session_id), legs
    GROUP BY ALL
)
