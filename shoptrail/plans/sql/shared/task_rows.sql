-- uses: session_rows, validate_tasks
-- The session rows within each valid request's dates.
SELECT task_id, session_rows.*
FROM validate_tasks
JOIN session_rows ON logged > start_date::VARCHAR AND logged < end_date::VARCHAR
