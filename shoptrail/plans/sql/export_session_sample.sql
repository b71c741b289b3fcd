-- uses: session_rollup
SELECT session_id AS sessionid, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS starttime,
    nullif(array_to_string(search_keywords, ','), '') AS searchkeywords,
    nullif(array_to_string(click_category_ids, ','), '') AS clickcategoryids
FROM session_rollup
