-- uses: session_rows
WITH credited AS (
    SELECT winner AS term, is_click, is_order, is_payment
    FROM session_rows
    ASOF JOIN (
        SELECT session_id, action_time, min(term) AS winner
        FROM session_rows
        WHERE term IS NOT NULL
        GROUP BY ALL
    ) USING (session_id, action_time)
)
SELECT term, searches, count(*) FILTER (is_click) AS click_rows,
    count(*) FILTER (is_order) AS order_rows, count(*) FILTER (is_payment) AS payment_rows
FROM (SELECT term, count(*) AS searches FROM session_rows WHERE term IS NOT NULL GROUP BY term)
LEFT JOIN credited USING (term)
GROUP BY ALL
