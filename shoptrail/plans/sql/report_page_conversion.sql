-- uses: export_conversion
SELECT 'nightly' AS taskid, * FROM export_conversion
