-- uses: task_sessions
SELECT task_id, session_id, start_time
FROM task_sessions
WINDOW stratum AS (PARTITION BY task_id, date_trunc('hour', start_time))
QUALIFY row_number() OVER (stratum ORDER BY md5('42:' || session_id)) <= floor(
    (count(*) OVER stratum / count(*) OVER (PARTITION BY task_id, start_time::DATE))
    * (100 // count(DISTINCT start_time::DATE) OVER (PARTITION BY task_id))
)
