-- uses: session_rows
SELECT src, dst, count(*) AS weight
FROM (
    SELECT click_product_id AS src,
        lead(click_product_id) OVER (
            PARTITION BY session_id ORDER BY action_time, page_id, click_product_id
        ) AS dst
    FROM session_rows
    WHERE click_product_id IS NOT NULL
)
WHERE src <> dst
GROUP BY ALL
