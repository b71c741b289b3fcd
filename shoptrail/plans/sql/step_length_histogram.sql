-- uses: session_rollup, buckets
SELECT measure, bucket, count(session_id) AS sessions,
    count(session_id) / (SELECT nullif(count(*), 0) FROM session_rollup) AS share
FROM buckets LEFT JOIN session_rollup ON step_length BETWEEN low AND high
WHERE measure = 'step_length'
GROUP BY measure, bucket
