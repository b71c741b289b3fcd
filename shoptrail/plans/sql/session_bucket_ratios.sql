-- uses: filter_age
SELECT session_count,
    ((200 * COLUMNS('_ratio$') + session_count) // greatest(2 * session_count, 1)) / 100
FROM (
    SELECT count(*) AS session_count,
        count(*) FILTER (visit_length BETWEEN 1 AND 3) AS visit_length_1s_3s_ratio,
        count(*) FILTER (visit_length BETWEEN 4 AND 6) AS visit_length_4s_6s_ratio,
        count(*) FILTER (visit_length BETWEEN 7 AND 9) AS visit_length_7s_9s_ratio,
        count(*) FILTER (visit_length BETWEEN 10 AND 30) AS visit_length_10s_30s_ratio,
        count(*) FILTER (visit_length BETWEEN 31 AND 60) AS visit_length_30s_60s_ratio,
        count(*) FILTER (visit_length BETWEEN 61 AND 180) AS visit_length_1m_3m_ratio,
        count(*) FILTER (visit_length BETWEEN 181 AND 600) AS visit_length_3m_10m_ratio,
        count(*) FILTER (visit_length BETWEEN 601 AND 1800) AS visit_length_10m_30m_ratio,
        count(*) FILTER (visit_length > 1800) AS visit_length_30m_ratio,
        count(*) FILTER (step_length BETWEEN 1 AND 3) AS step_length_1_3_ratio,
        count(*) FILTER (step_length BETWEEN 4 AND 6) AS step_length_4_6_ratio,
        count(*) FILTER (step_length BETWEEN 7 AND 9) AS step_length_7_9_ratio,
        count(*) FILTER (step_length BETWEEN 10 AND 30) AS step_length_10_30_ratio,
        count(*) FILTER (step_length BETWEEN 31 AND 60) AS step_length_30_60_ratio,
        count(*) FILTER (step_length > 60) AS step_length_60_ratio
    FROM filter_age
)
