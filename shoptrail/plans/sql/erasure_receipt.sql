-- uses: erasure_verdicts
SELECT date, count(*) AS erased_rows,
    count(*) FILTER (of_account) AS account_rows, count(*) FILTER (of_guest) AS guest_rows
FROM erasure_verdicts
WHERE of_account OR of_guest
GROUP BY date
