-- uses: session_rollup
-- The number of open sessions can only peak where a session or an hour starts.
WITH open_hours AS (
    SELECT session_id, start_time, end_time,
        unnest(generate_series(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR))
            AS hour_start
    FROM session_rollup
),
moments AS (
    SELECT hour_start, moment, count(*) AS open_sessions,
        count(*) FILTER (moment BETWEEN start_time AND end_time) AS open_then
    FROM (SELECT DISTINCT hour_start, greatest(start_time, hour_start) AS moment FROM open_hours)
    JOIN open_hours USING (hour_start)
    GROUP BY ALL
)
SELECT hour_start, open_sessions, open_then AS peak_sessions, moment AS peak_time
FROM moments
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY open_then DESC, moment) = 1
