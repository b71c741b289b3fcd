-- uses: described
WITH daily AS (
    SELECT click_category_id AS category_id, day, count(*) AS click_count
    FROM described
    WHERE click_category_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT *, click_count / nullif(baseline, 0) AS lift
FROM (
    SELECT *, (
        SELECT coalesce(sum(past.click_count), 0) / 7 FROM daily AS past
        WHERE past.category_id = daily.category_id AND daily.day - past.day BETWEEN 1 AND 7
    ) AS baseline
    FROM daily
)
WHERE day >= (SELECT min(day) + 7 FROM daily) AND click_count >= 10 AND click_count > 2 * baseline
