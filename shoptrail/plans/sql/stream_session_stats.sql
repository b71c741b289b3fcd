-- uses: session_bucket_ratios
SELECT * FROM session_bucket_ratios
