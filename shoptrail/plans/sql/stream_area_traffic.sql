-- uses: described
SELECT date_trunc('hour', action_time) AS hour_start, coalesce(area, 'unknown') AS area,
    count(*) AS views,
    count(*) FILTER (is_search) AS search_rows, count(*) FILTER (is_click) AS click_rows,
    count(*) FILTER (is_order) AS order_rows, count(*) FILTER (is_payment) AS payment_rows,
    count(DISTINCT user_id) AS users
FROM described LEFT JOIN city_info USING (city_id)
WHERE action_time IS NOT NULL
GROUP BY ALL
