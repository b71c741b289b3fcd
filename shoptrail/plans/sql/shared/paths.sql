-- uses: session_rows
SELECT *,
    row_number() OVER path AS step,
    lead(page_id) OVER path AS next_page,
    date_diff('second', action_time, lead(action_time) OVER path) AS dwell
FROM session_rows
WINDOW path AS (PARTITION BY session_id ORDER BY action_time, page_id)
