-- uses: erasure_verdicts
SELECT * EXCLUDE (of_account, of_guest) FROM erasure_verdicts WHERE NOT (of_account OR of_guest)
