-- uses: session_rollup
SELECT * FROM session_rollup
