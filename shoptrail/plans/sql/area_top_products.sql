-- uses: products, actions
SELECT area,
    row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id)::INT AS rank,
    * EXCLUDE (area)
FROM (
    SELECT coalesce(area, 'unknown') AS area, product_id, product_name, status,
        count(*) AS click_count, list_sort(list_distinct(list(city_name))) AS city_names
    FROM actions
    JOIN products ON product_id = click_product_id
    LEFT JOIN city_info USING (city_id)
    GROUP BY ALL
)
QUALIFY rank <= 3
