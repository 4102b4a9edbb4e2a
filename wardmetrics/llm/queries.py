"""Queries that run the corpus operators on full tables, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from wardmetrics.llm import byte_bpe
from wardmetrics.llm.columns import null_to_empty
from wardmetrics.llm.decontamination import mark_contaminated
from wardmetrics.llm.line_templates import drop_template_lines
from wardmetrics.llm.main_text import extract_main_text
from wardmetrics.llm.near_duplicates import mark_near_duplicates
from wardmetrics.llm.quality_classifier import fit_quality_model, score_quality
from wardmetrics.llm.quality_rules import apply_quality_rules
from wardmetrics.llm.shingles import JaccardSimilarity
from wardmetrics.llm.storage import read_table
from wardmetrics.llm.substring_dedup import remove_repeats

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance.

    ``short_items`` lists items that match verbatim but are too short to indicate contamination.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.edit_distance").alias("min_edit_distance"),
        concat_ws(",", col("short_matches.item_id").cast("array<string>")).alias(
            "short_items"
        ),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its base and line-frequency rule results."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on the positive labels of an 80% split.

    Training uses no negative labels, and no labels or text from the 20% holdout set.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (crc32(col("doc_id").cast("string")) % QUALITY_FOLDS).eqNullSafe(0)
    train_docs = docs.filter(~is_held_out)
    positive_ids = labels.filter(col("quality") == 1).select("doc_id")
    return score_quality(docs, fit_quality_model(train_docs, positive_ids)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with recurring templates and return each document's text and dropped count."""
    return drop_template_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", size("dropped_lines").cast("long").alias("n_dropped_lines")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and output hash."""
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded output."""
    vocabulary = byte_bpe.Vocabulary.read(VOCABULARY_FILE)
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(docs, vocabulary, packed=True).select(
        "doc_id",
        (length("ids") / byte_bpe.BYTES_PER_ID).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by two-word shingles and flag the document kept per cluster."""
    docs = read_table(spark, data_dir, "documents")
    marked_docs = mark_near_duplicates(docs, JaccardSimilarity(shingle_words=2))
    return marked_docs.select("doc_id", "n_shingles", "component_id", "kept")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
