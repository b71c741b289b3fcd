-- uses: dated_rows, legs
SELECT * FROM (
    SELECT session_id, row_number() OVER path AS step, page_id AS from_page,
        lead(page_id) OVER path AS to_page, action_time AS from_time,
        date_diff('second', action_time, lead(action_time) OVER path) AS seconds
    FROM dated_rows
    WINDOW path AS (PARTITION BY session_id ORDER BY action_time, page_id)
)
SEMI JOIN legs USING (from_page, to_page)
