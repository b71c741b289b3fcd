-- uses: filter_age
SELECT *, sum(sessions) OVER (PARTITION BY day)::BIGINT AS day_sessions,
    least(
        floor((sessions / day_sessions) * (1000 // count(DISTINCT day) OVER ())), sessions
    )::BIGINT AS quota
FROM (
    SELECT start_time::DATE AS day, hour(start_time)::INT AS hour, count(*) AS sessions
    FROM filter_age
    GROUP BY ALL
)
