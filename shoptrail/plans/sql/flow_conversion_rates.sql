-- uses: flow_hop_counts, flow_start_views
SELECT *, hop_count / nullif(base_count, 0) AS rate
FROM (
    SELECT *, coalesce(lag(hop_count) OVER (ORDER BY step), (FROM flow_start_views)) AS base_count
    FROM flow_hop_counts
)
