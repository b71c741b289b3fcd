-- uses: described
SELECT * FROM described WHERE action_time IS NOT NULL AND session_id <> ''
