-- uses: hops_in_flow, legs
SELECT legs.step, from_page, to_page, count(session_id) AS hop_count
FROM legs LEFT JOIN hops_in_flow USING (from_page, to_page)
GROUP BY ALL
