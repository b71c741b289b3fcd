-- uses: described
SELECT *,
    sum(actions) OVER (PARTITION BY day ORDER BY delay_days)
        / sum(actions) OVER (PARTITION BY day) AS complete_share
FROM (
    SELECT day, (date - day)::INT AS delay_days, count(*) AS actions
    FROM described
    WHERE date IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
