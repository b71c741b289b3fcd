-- uses: session_rollup, session_rows
WITH members AS (
    SELECT user_id, sex, if(age >= 0, age // 10 * 10, NULL) AS age_band, city, professional
    FROM user_info SEMI JOIN session_rollup USING (user_id)
),
left_0 AS (FROM members QUALIFY count(*) OVER (PARTITION BY sex, age_band, city, professional) < 5),
left_1 AS (FROM left_0 QUALIFY count(*) OVER (PARTITION BY sex, age_band, city) < 5),
left_2 AS (FROM left_1 QUALIFY count(*) OVER (PARTITION BY sex, age_band) < 5),
left_3 AS (FROM left_2 QUALIFY count(*) OVER (PARTITION BY sex) < 5),
left_4 AS (FROM left_3 QUALIFY count(*) OVER () < 5),
levels AS (
    SELECT user_id, sex, age_band, city, professional, (count(*) - 1)::INT AS hidden
    FROM (
        FROM members UNION ALL FROM left_0 UNION ALL FROM left_1 UNION ALL FROM left_2
        UNION ALL FROM left_3 UNION ALL FROM left_4
    )
    GROUP BY ALL
)
SELECT hidden, if(hidden < 4, sex, NULL) AS sex, if(hidden < 3, age_band, NULL) AS age_band,
    if(hidden < 2, city, NULL) AS city, if(hidden < 1, professional, NULL) AS professional,
    visit_length, step_length,
    session_id IN (
        SELECT session_id FROM session_rows WHERE len(pay_category_ids) + len(pay_product_ids) > 0
    ) AS paid
FROM session_rollup JOIN levels USING (user_id)
WHERE hidden < 5
