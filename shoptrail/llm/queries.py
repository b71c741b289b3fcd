"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import pii_candidates, secret_scan
from shoptrail.llm.byte_bpe import Vocabulary, encode_texts
from shoptrail.llm.embedding_dedup import find_near_duplicate_vectors
from shoptrail.llm.html_extraction import extract_main_text
from shoptrail.llm.license_scan import scan_licenses
from shoptrail.llm.near_dedup import near_duplicate_components
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.periodic_runs import find_periodic_runs
from shoptrail.llm.pii import scan_personal_data
from shoptrail.llm.quality import evaluate_quality
from shoptrail.llm.source_divergence import audit_sources
from shoptrail.llm.substring_dedup import remove_repeated_passages
from shoptrail.llm.token_counts import UnigramModel, count_tokens
from shoptrail.llm.vocabularies import resolve_vocabulary_path
from shoptrail.llm.words import normalize_whitespace

PACKING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus Parquet table from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality counts, ``kept`` flag and failed rules."""
    quality_df = evaluate_quality(read_corpus(spark, source_dir), language="lang")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    vocabulary = Vocabulary.from_json(resolve_vocabulary_path(PACKING_VOCABULARY))
    pieces_df = pack_documents(read_corpus(spark, source_dir), vocabulary)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's tokens using the unigram model."""
    model = UnigramModel.from_sentencepiece(
        resolve_vocabulary_path(COUNTING_VOCABULARY)
    )
    counts_df = count_tokens(read_corpus(spark, source_dir), model)
    return counts_df.select("doc_id", "n_tokens", "n_pretokens", "log_probability")


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's link count (cosine similarity >= 0.95), component and ``kept`` flag."""
    components_df = find_near_duplicate_vectors(
        read_corpus(spark, source_dir, "embeddings")
    )
    return components_df.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the locations of credentials in each document, without the matched values."""
    scanned_df = secret_scan.scan_secrets(read_corpus(spark, source_dir))
    return _build_span_report(scanned_df, secret_scan.BASE_KINDS)


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    vocabulary = Vocabulary.from_ranks(resolve_vocabulary_path(MULTILINGUAL_VOCABULARY))
    return encode_texts(
        read_corpus(spark, source_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.zeroifnull(F.array_max("ends")).cast("long").alias("covered_chars"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_corpus(spark, source_dir, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_corpus(spark, source_dir)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "is_license_text",
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    return near_duplicate_components(read_corpus(spark, source_dir))


def personal_data_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data. The data itself isn't returned."""
    return _build_span_report(
        scan_personal_data(read_corpus(spark, source_dir)), pii_candidates.BASE_KINDS
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count words removed per document by deduplicating 13-word passages from earlier documents."""
    deduped_df = remove_repeated_passages(read_corpus(spark, source_dir))
    digest = F.sha2(normalize_whitespace("kept_text"), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def source_divergences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each source's vocabulary divergence from same-language sources, and its top terms."""
    return audit_sources(read_corpus(spark, source_dir))


def build_periodic_run_report(documents: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run are broken by start, then period.
    """

    def format_run(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    lengths = F.col("runs.length")
    longest_run = F.get(
        "runs", (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )
    return find_periodic_runs(documents).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[longest_run[name].alias(name) for name in ("start", "length", "period")],
        F.floor(1000 * longest_run["length"] / longest_run["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(normalize_whitespace("collapsed_text"), 256).alias("collapsed_sha256"),
        "n_dropped",
    )


def _build_span_report(scanned_df: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Return per-kind counts and a digest of the base spans, plus all spans as a string."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return scanned_df.select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
