-- uses: described, user_rows
WITH waits AS (
    SELECT (coalesce(days[2], (SELECT max(day) FROM described)) - days[1])::INT AS wait_days,
        count(days[2]) AS repeaters, count(*) - count(days[2]) AS censored
    FROM (
        SELECT list_sort(list(DISTINCT day)) AS days
        FROM user_rows WHERE is_payment GROUP BY user_id
    )
    GROUP BY 1
)
SELECT wait_days, at_risk, repeaters, censored,
    product(1 - repeaters / at_risk) OVER (ORDER BY wait_days) AS survival
FROM (
    SELECT *, sum(repeaters + censored) OVER (ORDER BY wait_days DESC)::BIGINT AS at_risk FROM waits
)
