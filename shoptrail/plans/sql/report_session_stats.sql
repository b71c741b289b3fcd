-- uses: session_bucket_ratios
SELECT 'nightly' AS taskid, * FROM session_bucket_ratios
