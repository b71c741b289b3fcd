"""What the exactly definable corpus queries return, stated in plain DuckDB SQL.

The statements say what is computed, not how it scales, and the tests hold the queries to them.
"""

from shoptrail.llm.quality import STOP_WORDS

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"

QUALITY_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, lang, coalesce(text, '') AS text, {_WORDS.format("text")} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM words
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
        range(5) AS steps(step)
    GROUP BY doc_id
),
listed AS (SELECT unnest(string_split('{" ".join(STOP_WORDS.values())}', ' ')) AS word),
stops AS (
    SELECT doc_id, count(*) AS n_stop_words
    FROM words
    WHERE word IN (FROM listed UNION SELECT upper(word[1]) || word[2:] FROM listed)
    GROUP BY doc_id
),
counts AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
        concat_ws(',',
            if(word_chars / nullif(n_words, 0) NOT BETWEEN 2 AND 12, 'mean_word_length', NULL),
            if(n_symbols > 0.25 * n_words, 'symbol_ratio', NULL),
            if(n_words >= 50 AND coalesce(n_stop_words, 0) < 0.02 * n_words
                AND coalesce(lang IN {tuple(STOP_WORDS)}, true), 'stop_word_ratio', NULL),
            if(n_dup_lines > 0.5 * len(lines), 'duplicate_line_ratio', NULL),
            if(n_words >= 50 AND 0.9 * len(lines)
                < len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]),
                'bullet_line_ratio', NULL),
            if(n_words >= 50 AND 0.5 * len(lines)
                < len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]),
                'ellipsis_line_ratio', NULL)
        ) AS failed_rules
    FROM parts LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND failed_rules = '' AS kept,
    failed_rules
FROM counts
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE parts AS (
    SELECT doc_id,
        {_WORDS.format(f"translate(text, '{_ALPHABET.upper()}', '{_ALPHABET}')")} AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
shingles AS (
    SELECT DISTINCT doc_id, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
    QUALIFY len(shingle) = 5 OR place = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other_id FROM reach JOIN links ON links.doc_id = reach.other_id
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
    min(other_id) AS component_id,
    doc_id = min(other_id) AS kept
FROM reach
GROUP BY doc_id
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id, a.vector <> b.vector AS differ
    FROM usable AS a JOIN usable AS b ON a.vec_id <> b.vec_id
    WHERE if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.95
),
reach(vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reach.vec_id, links.other_id FROM reach JOIN links ON links.vec_id = reach.other_id
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(other_id) AS component_id,
    vec_id = min(other_id) AS kept,
    (SELECT max(1.0::DOUBLE) FROM links WHERE differ) AS audited_recall
FROM reach
GROUP BY vec_id
"""

REPEATED_PASSAGES_SQL = f"""
WITH parts AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
removed AS (
    SELECT doc_id, place + step AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
        range(13) AS steps(step)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM parts LEFT JOIN kept USING (doc_id)
"""

SOURCE_DIVERGENCES_SQL = rf"""
WITH filled AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(coalesce(text, ''), '{_ALPHABET.upper()}', '{_ALPHABET}') AS text
    FROM documents
),
uses AS MATERIALIZED (
    SELECT document, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM filled
),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 10),
sources AS (SELECT DISTINCT lang, source FROM filled),
counts AS (
    SELECT lang, source, term, count(document)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
),
usual AS (
    SELECT lang, term, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY ALL)
),
pair_sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares AS a JOIN shares AS b USING (lang, term)
    GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN pair_sums USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares JOIN usual USING (lang, term)
    WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
"""
