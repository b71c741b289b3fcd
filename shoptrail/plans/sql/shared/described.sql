-- uses: actions
-- Typed actions with their day, week, search term and kinds.
SELECT *,
    action_time::DATE AS day,
    date_trunc('week', action_time)::DATE AS week,
    nullif(trim(regexp_replace(lower(search_keyword), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS term,
    search_keyword IS NOT NULL AS is_search,
    click_category_id IS NOT NULL OR click_product_id IS NOT NULL AS is_click,
    len(order_category_ids) + len(order_product_ids) > 0 AS is_order,
    len(pay_category_ids) + len(pay_product_ids) > 0 AS is_payment
FROM actions
