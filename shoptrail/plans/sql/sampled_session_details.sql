-- uses: actions, stratified_sample
SELECT actions.* EXCLUDE (logged),
    date_diff('second', min(action_time) OVER (PARTITION BY session_id), action_time)
        AS offset_seconds
FROM actions SEMI JOIN stratified_sample USING (session_id)
WHERE action_time IS NOT NULL AND logged > '2019-08-01' AND logged < '2019-09-30'
