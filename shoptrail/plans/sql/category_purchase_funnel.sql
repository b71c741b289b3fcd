-- uses: category_mentions
WITH journeys AS (
    SELECT category_id, min(action_time) FILTER (kind = 'click') AS first_click,
        list(action_time) FILTER (kind = 'order') AS orders,
        max(action_time) FILTER (kind = 'pay') AS last_payment
    FROM category_mentions
    WHERE action_time IS NOT NULL AND session_id <> ''
    GROUP BY category_id, session_id
)
SELECT category_id, count(*) AS clicked, count(first_order) AS ordered,
    count(*) FILTER (last_payment >= first_order) AS paid,
    ordered / clicked AS order_rate, paid / nullif(ordered, 0) AS pay_rate
FROM (SELECT *, list_min([t FOR t IN orders IF t >= first_click]) AS first_order FROM journeys)
WHERE first_click IS NOT NULL
GROUP BY category_id
