-- uses: session_rollup
SELECT start_time::DATE AS day, hour(start_time)::INT AS hour, count(*) AS sessions
FROM session_rollup
GROUP BY ALL
