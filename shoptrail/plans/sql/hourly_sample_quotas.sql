-- uses: sessions_per_hour
SELECT *, sum(sessions) OVER (PARTITION BY day)::BIGINT AS day_sessions,
    least(
        floor((sessions / day_sessions) * (1000 // count(DISTINCT day) OVER ())), sessions
    )::BIGINT AS quota
FROM sessions_per_hour
