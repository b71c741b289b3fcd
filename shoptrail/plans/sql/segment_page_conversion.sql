-- uses: paths, legs, session_rollup
SELECT * EXCLUDE (views),
    coalesce(lag(hop_count) OVER (PARTITION BY sex, age_band ORDER BY step), views) AS base_count,
    hop_count / nullif(base_count, 0) AS rate
FROM (
    SELECT if(sex IN ('male', 'female'), sex, 'unknown') AS sex,
        CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 20 THEN 'under_20'
            WHEN age <= 50 THEN '20_50' ELSE 'over_50' END AS age_band,
        legs.step, from_page, to_page,
        count(*) FILTER (page_id = from_page AND next_page = to_page) AS hop_count,
        count(*) FILTER (page_id = from_page) AS views
    FROM session_rollup JOIN user_info USING (user_id) JOIN paths USING (session_id), legs
    GROUP BY ALL
)
