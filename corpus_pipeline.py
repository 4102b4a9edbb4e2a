"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns and keep ``n_chars`` in sync with ``text``.
Every stage accepts an empty DataFrame, and extra columns are passed through unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size, struct

from wardmetrics.llm import byte_bpe
from wardmetrics.llm.decontamination import mark_contaminated
from wardmetrics.llm.line_templates import drop_template_lines
from wardmetrics.llm.near_duplicates import mark_near_duplicates
from wardmetrics.llm.quality_rules import apply_quality_rules
from wardmetrics.llm.queries import VOCABULARY_FILE
from wardmetrics.llm.storage import read_parquet, read_table
from wardmetrics.sources.scratch import scratch_folder


def _apply_filter(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], keep_condition: Column
) -> DataFrame:
    """Apply the operator and filter its output, returning the input columns with updated text."""
    annotated_df = operator(
        docs.select("doc_id", "text", "source", struct("*").alias("given"))
    )
    updated_row = col("given").withField("text", col("text"))
    updated_row = updated_row.withField("n_chars", length("text").cast("long"))
    return (
        annotated_df.filter(keep_condition)
        .select(updated_row.alias("current"))
        .select("current.*")
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's frequent lines and drop low-quality documents.

    Documents are dropped if they are null, short or repetitive, or lose too much text in cleaning.
    """
    return _apply_filter(docs, apply_quality_rules, col("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring line templates from all but the first document that contains them.

    A document is dropped only if this leaves it blank. Null and empty texts are kept.
    """
    keep_condition = (size("dropped_lines") == 0) | col("text").rlike(r"\S")
    return _apply_filter(
        docs, lambda df: drop_template_lines(df, keep_first=True), keep_condition
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and remove duplicate rows.

    Documents with no words or a null ID are not clustered and are kept.
    """
    deduped_df = _apply_filter(docs, mark_near_duplicates, col("kept"))
    # Checking ID uniqueness is much cheaper than an unnecessary shuffle of the text column.
    ids_are_unique = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return (
        deduped_df if ids_are_unique else deduped_df.dropDuplicates(["doc_id", "text"])
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_filter(
        docs, lambda df: mark_contaminated(df, benchmark), ~col("contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and a round-trip flag. Null text is treated as empty."""
    vocabulary = byte_bpe.Vocabulary.read(VOCABULARY_FILE)
    digest = sha2(coalesce("text", lit("")), 256).alias("digest")
    texts_df = docs.select("doc_id", "lang", "source", "text", digest)
    return byte_bpe.round_trip(texts_df, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (sha2("decoded", 256) == col("digest")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared scratch space."""
    scratch_dir = scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = read_parquet(spark, f"{scratch_dir}/{name}")
    return docs
