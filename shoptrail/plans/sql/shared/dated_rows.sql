-- uses: session_rows
-- The session rows within the standard dates.
SELECT * FROM session_rows WHERE logged > '2019-08-01' AND logged < '2019-09-30'
