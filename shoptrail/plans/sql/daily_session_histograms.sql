-- uses: session_rollup, buckets
SELECT start_time::DATE AS day, measure, bucket,
    count(*) FILTER (
        if(measure = 'visit_length', visit_length, step_length) BETWEEN low AND high
    ) AS sessions,
    sessions / count(*) AS share
FROM session_rollup, buckets
GROUP BY day, measure, bucket
