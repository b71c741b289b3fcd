-- uses: actions
SELECT * EXCLUDE (logged) FROM actions
