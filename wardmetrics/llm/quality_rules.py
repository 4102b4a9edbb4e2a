"""Rule-based quality filtering using only built-in Spark functions.

The base rules evaluate each document independently. The line-frequency rule compares documents
from the same host: lines shared by many of them are boilerplate, such as navigation or notices,
and documents that are mostly boilerplate are rejected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardmetrics.llm.columns import (
    left_join_by_key,
    document_key,
    let,
    lines,
    null_to_empty,
    with_struct_fields,
    remove_lines,
    words,
)
from wardmetrics.llm.storage import materialize, stored_briefly, stored_large

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the quality rules.

    A line is removed if it appears in more than ``max_line_documents`` documents from one host.
    Lines of at most ``short_line_words`` words recur by chance on large hosts, so they must also
    appear in more than ``max_line_share`` of the host's documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.005
    max_removed_percent: int = 50
    short_line_words: int = 2


def _find_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items whose key is not unique. An item may be returned twice.

    Sorting the items must also order them by key.
    """

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        indices = F.filter(
            sequence(lit(1), size(sorted_items)),
            lambda i: key_fn(get(sorted_items, i)) == key_fn(get(sorted_items, i - 1)),
        )
        return flatten(
            transform(indices, lambda i: array(sorted_items[i - 1], sorted_items[i]))
        )

    return let(sort_array(items), find_adjacent_duplicates)


def _repeated_word_count(tokens: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Trigrams are first sorted as packed integers, with a hash in the high bits and the start index
    in the low bits. Only those with matching hashes are then sorted as strings, which is several
    times slower but exact.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32) + start

    def unpack_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    packed_keys = transform(sequence(lit(0), size(tokens) - 3), pack_trigram)
    candidates = array_distinct(
        _find_duplicates(packed_keys, lambda key: shiftright(key, 32))
    )
    duplicates = _find_duplicates(
        transform(candidates, unpack_trigram), lambda x: x.words
    )
    positions = flatten(transform(duplicates, lambda x: sequence(x.start, x.start + 2)))
    return when(size(tokens) > 3, size(array_distinct(positions))).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of per-text counts, all of which are 0 for null text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by repeated trigrams.
    """
    text = null_to_empty(text)
    non_blank_lines = F.filter(
        lines(text), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    n_dup_lines = let(
        non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
    )

    def compute_counts(tokens: Column) -> Column:
        fields = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _repeated_word_count(tokens),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return let(words(text), compute_counts)


def _hash_lines(docs: DataFrame, host: str) -> DataFrame:
    """Return a narrow row per non-blank line, hashed after normalizing case, spacing and digits."""
    lines_df = docs.select(
        document_key(host, "text").alias("key"),
        xxhash64(host).alias("host"),
        xxhash64("text").alias("content"),
        "text",
    ).select(
        "key", "host", "content", posexplode(lines(col("text"))).alias("number", "line")
    )
    normalized = regexp_replace(lower(array_join("tokens", " ")), "[0-9]+", "0")
    return (
        lines_df.filter(col("line").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("tokens", words(col("line")))
        .withColumns({"line": xxhash64(normalized), "tokens": size("tokens")})
    )


def _find_frequent_lines(hashed_lines: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the (host, line) pairs that exceed the frequency thresholds."""
    doc_count = count_distinct("content")
    host_counts = hashed_lines.groupBy("host").agg(doc_count.alias("host_documents"))
    is_common = col("documents") > limits.max_line_share * col("host_documents")
    return (
        hashed_lines.groupBy("host", "line")
        .agg(doc_count.alias("documents"), F.max("tokens").alias("tokens"))
        .filter(col("documents") > limits.max_line_documents)
        .join(materialize(host_counts), "host")
        .filter((col("tokens") > limits.short_line_words) | is_common)
        .select("host", "line")
    )


def apply_quality_rules(
    docs: DataFrame, limits: QualityLimits = QualityLimits(), host: str = "source"
) -> DataFrame:
    """Remove each host's frequent lines from ``text`` and flag the documents to keep.

    Adds the ``text_statistics`` fields for the original text, plus:

    - ``base_failed``: the text has too few words, or too many words in repeated trigrams;
    - ``removed_lines`` and ``n_removed_words``: the indices and word count of the removed lines;
    - ``depleted``: more than ``max_removed_percent`` of the words were removed;
    - ``kept``: neither ``base_failed`` nor ``depleted`` is true.

    Documents with identical text are counted once, so a widely copied article is left for
    deduplication rather than mistaken for boilerplate. Null hosts are treated as a single host.
    Null or empty text has no words, is left unchanged and is not kept. Null and duplicate ids are
    supported, and text is never truncated.
    """
    with stored_briefly(_hash_lines(docs, host)) as hashed_lines:
        frequent_lines = materialize(_find_frequent_lines(hashed_lines, limits))
        removals = stored_large(
            hashed_lines.join(frequent_lines, ["host", "line"], "left_semi")
            .select("key", "number", "tokens")
            .distinct()
            .groupBy("key")
            .agg(
                sort_array(collect_list("number")).alias("removed_lines"),
                F.sum("tokens").alias("n_removed_words"),
            )
        )
    n_words = col("n_words")
    n_removed_words = coalesce("n_removed_words", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed_words > limits.max_removed_percent * n_words
    docs_with_stats = with_struct_fields(docs, text_statistics(col("text")))
    return left_join_by_key(
        docs_with_stats, document_key(host, "text"), removals
    ).withColumns(
        {
            "text": remove_lines(col("text"), col("removed_lines")),
            "removed_lines": coalesce("removed_lines", array()),
            "n_removed_words": n_removed_words,
            "base_failed": base_failed,
            "depleted": exceeds_removal_limit,
            "kept": ~base_failed & ~exceeds_removal_limit,
        }
    )
