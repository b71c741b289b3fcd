-- uses: actions
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, category_id)::INT AS rank,
    category_id, count(*) AS click_count
FROM (
    SELECT click_category_id AS category_id,
        time_bucket(INTERVAL 10 MINUTES, action_time) - to_minutes(10 * unnest(range(6)))
            AS window_start
    FROM actions
    WHERE action_time IS NOT NULL AND click_category_id IS NOT NULL
)
GROUP BY window_start, category_id
QUALIFY rank <= 3
