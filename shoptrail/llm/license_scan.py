"""Detect licences by the digest of their normalized text, using only built-in Spark functions."""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.columns import any_of
from shoptrail.llm.columns import let, text_or_empty
from shoptrail.llm.license_texts import DIGESTS, TEXTS, known_texts
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.runtime import materialize

# Spelling variants mapped to a canonical form, written without spaces or punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "version": "v",
    "whilst": "while",
}

# A copyright statement ends at the end of its line or sentence, or where licence text begins.
# A full stop after an initial or a short abbreviation is not a sentence boundary.
_LICENSE_PHRASES = (
    r"(?:licen[cs]ed|released|distributed|available) under|licen[cs]e:"
    r"|this (?:work|file|project|software|code|program|source) "
)
_STATEMENT_END = (
    r"$|all rights reserved|permission (?:is hereby|to use)|redistribution and use|spdx-"
    rf"|[.,;>)-] ++(?:{_LICENSE_PHRASES})|\.(?<=[a-z]{{4}}\.)(?: ++\S++){{3}}"
)
# Line prefixes that are not part of the licence: copyright statements and list markers.
_COPYRIGHT = rf"(?:copyright *+(?:\(c\)|[©<\[{{]|\d{{4}})|©|\(c\) *+\d{{4}}).*?(?={_STATEMENT_END})"
_LINE_PREFIX = rf"(?md)^[ \t#*/;!%-]*+(?:{_COPYRIGHT}|\(?[0-9a-z][.)] ++(?=\p{{L}}))"
# Clauses that contain the copyright holder's name, written without spaces or punctuation.
_LIABILITY = "beliablefor"
_HOLDER_NAME = (
    "(neitherthenameof|thissoftwareisprovidedby|innoeventshall).{1,80}?"
    f"(northenamesof|asisandany|{_LIABILITY})"
)
_OR_LATER = {f"{last_digit}+": f"{last_digit} or later" for last_digit in range(4)}
_SPDX_TAG = "spdx-license-identifier:"
_UP_TO_OPERATOR = rf"((?:{_SPDX_TAG}|\G(?<!\A))[ (]*+[\w.+-]++\)*+) ++(?:or|and|with) "


def normalize_lines(text: Column) -> Column:
    """Lowercase text, strip copyright statements, and keep only letters, digits and newlines.

    SPDX expressions are split into one line per licence, and a version's + becomes "or later".
    """

    def split_spdx_expressions(lines: Column) -> Column:
        split_lines = F.regexp_replace(lines, _UP_TO_OPERATOR, f"$1\n{_SPDX_TAG}")
        return F.when(lines.contains(_SPDX_TAG), split_lines).otherwise(lines)

    lines = _apply_replacements(F.lower(text), {"\r\n": "\n", "\r": "\n"})
    body = F.regexp_replace(let(lines, split_spdx_expressions), _LINE_PREFIX, "")
    body = _apply_replacements(
        body, {"&": "and", "rights reserved. ": "rights reserved\n", **_OR_LATER}
    )
    return F.regexp_replace(body, r"[^a-z\n\p{L}\p{N}]+", "")


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _extract_embedded_licenses(normalized_text: Column) -> Column:
    """Extract substrings that start and end like a known short licence, anywhere in the text."""
    boundaries = set()
    for text in TEXTS.values():
        license_text = re.sub("[^a-z0-9]", "", text.lower())
        suffixes = (license_text[-size:] for size in range(12, len(license_text)))
        boundaries.add(
            (
                license_text[:24],
                next(suffix for suffix in suffixes if license_text.count(suffix) == 1),
            )
        )
    max_length = max(map(len, TEXTS.values()))
    pattern = "|".join(
        f"{prefix}.{{0,{max_length}}}?{suffix}" for prefix, suffix in sorted(boundaries)
    )
    has_prefix = any_of(
        normalized_text.contains(prefix) for prefix, _ in sorted(boundaries)
    )
    return F.when(
        has_prefix, F.regexp_extract_all(normalized_text, F.lit(pattern), 0)
    ).otherwise(F.array())


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _digest(normalized_text: Column) -> Column:
    without_holder = F.regexp_replace(normalized_text, _HOLDER_NAME, "$1$2")
    normalized_text = F.when(
        normalized_text.contains(_LIABILITY), without_holder
    ).otherwise(normalized_text)
    return F.sha2(_apply_replacements(normalized_text, EQUIVALENT_SPELLINGS), 256)


def build_catalog(texts: DataFrame) -> DataFrame:
    """Build a digest catalog from ``license`` and ``text``, dropping texts that normalize to empty."""
    normalized_text = _remove_newlines(normalize_lines(text_or_empty("text")))
    non_empty_texts = texts.select("license", normalized_text.alias("wording")).filter(
        F.col("wording") != ""
    )
    return non_empty_texts.select("license", _digest(F.col("wording")).alias("digest"))


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``digest`` rows for common open licences and their notices."""
    texts = pa.table([*zip(*known_texts())], names=["license", "text"])
    digests = pa.table({"license": list(DIGESTS.values()), "digest": list(DIGESTS)})
    return build_catalog(spark.createDataFrame(texts)).union(
        spark.createDataFrame(digests)
    )


def scan_licenses(
    documents: DataFrame,
    catalog: DataFrame | None = None,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return one row per ``key`` with its sorted ``licenses`` and an ``is_license_text`` flag.

    Three kinds of segment are matched against ``catalog`` by digest: the full text (licence
    files), each paragraph and line (notices in other documents), and substrings that start and end
    like a short licence (file headers). A licence doesn't match if it is only mentioned in a
    sentence, or was modified beyond the holder's name. The catalog needs a ``license`` column and
    either ``text`` or ``digest``. It is broadcast when small enough, in which case only keys and
    licence names are shuffled.

    Null or empty texts have no licences, and long texts are not truncated. Rows with the same key,
    including null, are treated as one document with the union of their licences. Other columns are
    ignored. Empty input produces an empty result.
    """
    catalog = default_catalog(documents.sparkSession) if catalog is None else catalog
    license_lookup = build_catalog(catalog) if "text" in catalog.columns else catalog
    license_lookup = materialize(license_lookup.select("digest", "license").distinct())

    def extract_segments(lines: Column) -> Column:
        passages = F.transform(
            F.concat(F.array(lines), F.split(lines, "\n\n")), _remove_newlines
        )
        candidates = let(
            passages,
            lambda texts: F.concat(texts, _extract_embedded_licenses(texts[0])),
        )
        return F.array_remove(
            F.array_distinct(F.concat(candidates, F.split(lines, "\n"))), ""
        )

    exploded_segments = F.posexplode_outer(
        let(normalize_lines(text_or_empty(text)), extract_segments)
    )
    # Empty texts match nothing. Replace their null digest with a hash of the key to avoid join skew.
    digest = F.coalesce(_digest(F.col("unit")), F.hash("key").cast("string")).alias(
        "digest"
    )
    segments = documents.select(
        F.col(key).alias("key"), exploded_segments.alias("part", "unit")
    )
    digests = segments.select("key", "part", digest)
    matched = digests.join(
        broadcast_if_small(license_lookup, license_lookup.count()), "digest", "left"
    )
    return matched.groupBy(F.col("key").alias(key)).agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.bool_or((F.col("part") == 0) & F.isnotnull("license")).alias(
            "is_license_text"
        ),
    )
