-- uses: user_rows
WITH metrics(metric) AS (VALUES ('sessions'), ('orders'), ('payments')),
participants AS (
    SELECT metric, md5('42:' || user_id)[1] <= '7' AS in_a,
        count(DISTINCT event) FILTER (day < '2019-09-02') AS x,
        count(DISTINCT event) FILTER (day >= '2019-09-02') AS y
    FROM (
        SELECT *, CASE
            WHEN metric = 'sessions' THEN nullif(session_id, '')
            WHEN if(metric = 'orders', is_order, is_payment) THEN action_time::VARCHAR END AS event
        FROM user_rows, metrics
        WHERE day BETWEEN '2019-08-05' AND '2019-09-29'
    )
    GROUP BY metric, user_id
    HAVING max(day) >= '2019-09-02'
),
adjusted AS (
    SELECT *,
        y - x * coalesce(covar_pop(x, y) OVER pooled / nullif(var_pop(x) OVER pooled, 0), 0) AS z
    FROM participants
    WINDOW pooled AS (PARTITION BY metric)
)
SELECT metric, count(*) FILTER (in_a) AS users_a, count(*) FILTER (NOT in_a) AS users_b,
    avg(y) FILTER (in_a) AS mean_a, avg(y) FILTER (NOT in_a) AS mean_b,
    avg(z) FILTER (NOT in_a) - avg(z) FILTER (in_a) AS effect,
    sqrt(var_samp(z) FILTER (in_a) / users_a + var_samp(z) FILTER (NOT in_a) / users_b)
        AS standard_error
FROM metrics LEFT JOIN adjusted USING (metric)
GROUP BY metric
