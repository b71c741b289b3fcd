-- uses: category_mentions
WITH runs AS (
    SELECT 'week_' || week AS taskid, category_id AS categoryid,
        count(*) FILTER (kind = 'click') AS clickcount,
        count(*) FILTER (kind = 'order') AS ordercount,
        count(*) FILTER (kind = 'pay') AS paycount
    FROM category_mentions
    WHERE week IS NOT NULL
    GROUP BY week, category_id
    QUALIFY row_number() OVER (
        PARTITION BY week ORDER BY clickcount DESC, ordercount DESC, paycount DESC, category_id
    ) <= 10
)
SELECT 'named' AS pick, * FROM runs WHERE taskid = 'week_2019-09-02'
UNION ALL
SELECT 'default', * FROM runs WHERE taskid = (SELECT min(taskid) FROM runs)
