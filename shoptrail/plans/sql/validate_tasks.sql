-- DuckDB reads strict JSON only, so bare keys are quoted first.
WITH quoted AS (
    SELECT task_id, CASE WHEN json_valid(text) THEN text END AS text
    FROM (
        SELECT task_id, regexp_replace(task_param, '([{,]\s*)(\w+)\s*:', '\1"\2":', 'g') AS text
        FROM analysis_task
    )
),
given AS (
    SELECT task_id, json_type(text) = 'OBJECT' AS is_object, nullif(text ->> 'sex', '') AS sex,
        [
            CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') THEN try_cast(value AS DATE) END
            FOR value IN [text ->> 'startDate', text ->> 'endDate']
        ] AS dates,
        [value FOR value IN [text ->> 'startAge', text ->> 'endAge'] IF value <> ''] AS ages,
        [
            [entry FOR entry IN string_split(coalesce(text ->> key, ''), ',') IF entry <> '']
            FOR key IN ['professionals', 'cities', 'keywords', 'categoryIds', 'targetPageFlow']
        ] AS lists
    FROM quoted
),
judged AS (
    SELECT *, CASE
        WHEN is_object IS NOT TRUE THEN 'bad_json'
        WHEN list_count(dates) < 2 THEN 'bad_date'
        WHEN list_bool_or([
            NOT regexp_full_match(number, '[0-9]{1,9}') FOR number IN ages || lists[4] || lists[5]
        ]) THEN 'bad_number'
        WHEN len(lists[5]) = 1 THEN 'short_flow'
        ELSE 'ok' END AS status
    FROM given
)
SELECT task_id, status, parameters.* EXCLUDE (task_id)
FROM judged
LEFT JOIN (
    SELECT task_id, dates[1] AS start_date, dates[2] AS end_date,
        CASE WHEN len(ages) = 2 THEN try_cast(ages[1] AS INT) END AS start_age,
        try_cast(ages[2] AS INT) AS end_age,
        lists[1] AS professionals, lists[2] AS cities, sex, lists[3] AS keywords,
        try_cast(lists[4] AS BIGINT[]) AS category_ids, try_cast(lists[5] AS BIGINT[]) AS page_flow
    FROM judged
    WHERE status = 'ok'
) AS parameters USING (task_id)
