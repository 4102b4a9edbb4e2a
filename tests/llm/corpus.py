"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardmetrics.operators.frames import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = """key key_ KEY__ record line tokens leaf content host block words page given root
    kept score spans ids decoded n_words leaks removed_spans dropped_lines listed verdict""".split()


def random_text(seed: object, n_words: int = 60) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=6)) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Return the text with ``n_edits`` random word substitutions, insertions or deletions."""
    rng = random.Random(str(seed))
    words = text.split()
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        new_word = random_text((seed, position), 1)
        words[position : position + 1] = rng.choice(
            [[], [new_word], [new_word, words[position]]]
        )
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Mapping | list, sources: Mapping = {}
) -> DataFrame:
    """Build a multi-partition documents DataFrame from an ID-to-text mapping or (ID, text) pairs."""
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    rows = [
        (doc_id, text, None, sources.get(doc_id), text and len(text) or None)
        for doc_id, text in pairs
    ]
    return literal_table(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def read_sample_column(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
