-- uses: flow_conversion_rates
SELECT string_agg(
    from_page || '_' || to_page || '='
        || coalesce(printf('%d.%06d', millionths // 1000000, millionths % 1000000), 'null'),
    '|' ORDER BY step
) AS convert
FROM (
    SELECT *, (2000000 * hop_count + base_count) // nullif(2 * base_count, 0) AS millionths
    FROM flow_conversion_rates
)
