"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its
result is written as Parquet to the shared directory and read back for the next stage.

Every stage processes full texts of any length, ignores columns outside the ``documents`` schema,
and returns an empty result for empty input. Nulls in unused columns pass through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.byte_bpe import Vocabulary
from shoptrail.llm.near_dedup import ChosenPathConfig, drop_near_duplicates
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.quality import evaluate_quality
from shoptrail.llm.queries import PACKING_VOCABULARY, read_corpus
from shoptrail.llm.secret_scan import scan_secrets
from shoptrail.llm.vocabularies import resolve_vocabulary_path
from shoptrail.runtime import build_session, materialize_step, release_materialized

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows and rows with a null id are evaluated like any other.
    """
    return (
        evaluate_quality(docs, language="lang").filter("kept").select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% overlap, keeping the smallest id in each group.

    Exact duplicate rows are reduced to one. Rows with a null id, or with null or empty text, are
    never treated as duplicates.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), ChosenPathConfig(percent=80)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials and update ``n_chars``. Documents without secrets are unchanged.

    All rows are kept, including duplicates, and null or empty text is preserved.
    """
    n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    redacted = scan_secrets(docs).withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    )
    return redacted.select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into chunks and pack them into 1,024-token sequences.

    Every row is packed, including duplicates and rows with a null id. Null or empty text produces
    only the separator token.
    """
    vocabulary = Vocabulary.from_json(resolve_vocabulary_path(PACKING_VOCABULARY))
    return pack_documents(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``. Empty input gives an empty result."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_step(stage, spark, docs, sf_dir)
        release_materialized(stage_input)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Prepare a corpus as packed training sequences."
    )
    parser.add_argument(
        "--source", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
