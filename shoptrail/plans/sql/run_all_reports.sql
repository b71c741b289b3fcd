-- uses: stratified_sample, report_top_categories, report_top_sessions
SELECT * FROM (VALUES
    ('report_session_stats', 1),
    ('report_session_sample', (SELECT count(*) FROM stratified_sample)),
    ('report_top_categories', (SELECT count(*) FROM report_top_categories)),
    ('report_top_sessions', (SELECT count(*) FROM report_top_sessions)),
    ('report_page_conversion', 1)
) AS reports(report, stored_rows)
