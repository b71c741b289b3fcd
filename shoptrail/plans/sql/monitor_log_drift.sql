-- uses: described
WITH counts AS (
    SELECT day, column_name, value, count(*) AS n
    FROM (
        SELECT day, unnest(['page_id', 'city_id', 'click_category_id']) AS column_name,
            unnest([page_id, city_id, coalesce(click_category_id, -1)]) AS value
        FROM described
    )
    GROUP BY ALL
),
sides AS (
    SELECT days.day, column_name, value,
        sum(if(counts.day = days.day, n, 0)) AS today, sum(if(counts.day < days.day, n, 0)) AS past
    FROM (SELECT DISTINCT day FROM counts) AS days
    JOIN counts ON counts.day BETWEEN days.day - 7 AND days.day
    GROUP BY ALL
),
totalled AS (
    SELECT *, sum(today) OVER whole AS actions, sum(past) OVER whole AS baseline_actions
    FROM sides
    WINDOW whole AS (PARTITION BY day, column_name)
)
SELECT day, column_name, actions::BIGINT AS actions, baseline_actions::BIGINT AS baseline_actions,
    sum(abs(gap)) / max(actions * baseline_actions) / 2 AS distance,
    first(value ORDER BY abs(gap) DESC, value) AS top_value,
    first(gap / (actions * baseline_actions) ORDER BY abs(gap) DESC, value) AS top_shift,
    count(*) FILTER (past = 0) AS new_values, count(*) FILTER (today = 0) AS lost_values
FROM (SELECT *, today * baseline_actions - past * actions AS gap FROM totalled)
WHERE baseline_actions > 0
GROUP BY 1, 2, 3, 4
