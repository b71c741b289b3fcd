-- uses: dated_rows
SELECT count(*) AS start_views FROM dated_rows WHERE page_id = 1
