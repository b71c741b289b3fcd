-- uses: described
-- DuckDB counts edits in bytes, so each character of a pair is first replaced by a single byte.
WITH terms AS MATERIALIZED (
    SELECT term, count(DISTINCT session_id) AS sessions,
        regexp_replace(term, '[^0-9]', '', 'g') AS digits,
        regexp_extract_all(term, '(?s).') AS letters,
        CASE WHEN length(term) >= 6 THEN 2 WHEN length(term) >= 3 THEN 1 ELSE 0 END AS allowed
    FROM described
    WHERE term IS NOT NULL AND session_id <> ''
    GROUP BY term
),
pairs AS MATERIALIZED (
    SELECT a.*, b.term AS suggestion, b.sessions AS suggestion_sessions, b.letters AS others,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM terms AS a JOIN terms AS b USING (digits)
    WHERE b.sessions >= 3 * a.sessions AND abs(len(a.letters) - len(b.letters)) <= a.allowed
        AND length(translate(a.term, b.term, '')) <= a.allowed
)
SELECT term, sessions, suggestion, suggestion_sessions,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN others], '')
    )::INT AS distance
FROM pairs
WHERE distance <= allowed
QUALIFY row_number() OVER (
    PARTITION BY term ORDER BY distance, suggestion_sessions DESC, suggestion) = 1
