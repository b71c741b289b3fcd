-- uses: normalize_actions
SELECT * FROM normalize_actions WHERE action_time IS NOT NULL AND session_id <> ''
