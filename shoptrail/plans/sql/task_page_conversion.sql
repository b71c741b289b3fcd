-- uses: task_rows, validate_tasks
WITH moves AS (
    SELECT task_id, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY task_id, session_id ORDER BY action_time, page_id) AS next
    FROM task_rows
),
legs AS (
    SELECT task_id, step::INT AS step, page_flow[step] AS from_page, page_flow[step + 1] AS to_page
    FROM (SELECT *, unnest(range(1, len(page_flow))) AS step FROM validate_tasks)
),
counted AS (
    SELECT task_id, step, from_page, to_page,
        count(*) FILTER (next = to_page) AS hop_count, count(moves.from_page) AS views
    FROM legs LEFT JOIN moves USING (task_id, from_page)
    GROUP BY ALL
)
SELECT * EXCLUDE (views),
    coalesce(lag(hop_count) OVER (PARTITION BY task_id ORDER BY step), views) AS base_count,
    hop_count / nullif(base_count, 0) AS rate
FROM counted
