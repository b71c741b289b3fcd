SELECT * FROM (VALUES
    ('visit_length', '1s_3s', 1, 3), ('visit_length', '4s_6s', 4, 6),
    ('visit_length', '7s_9s', 7, 9), ('visit_length', '10s_30s', 10, 30),
    ('visit_length', '30s_60s', 31, 60), ('visit_length', '1m_3m', 61, 180),
    ('visit_length', '3m_10m', 181, 600), ('visit_length', '10m_30m', 601, 1800),
    ('visit_length', '30m', 1801, 1e18),
    ('step_length', '1_3', 1, 3), ('step_length', '4_6', 4, 6), ('step_length', '7_9', 7, 9),
    ('step_length', '10_30', 10, 30), ('step_length', '30_60', 31, 60),
    ('step_length', '60', 61, 1e18)
) AS bounds(measure, bucket, low, high)
