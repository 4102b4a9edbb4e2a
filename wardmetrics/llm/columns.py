"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

_MAX_ID = 2**63 - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace (space and 0x09-0x0D)."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def lines(text: Column) -> Column:
    """Split text on line feeds, keeping blank lines."""
    return split(text, "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based line numbers. Null text stays null."""

    def join_remaining_lines(all_lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(all_lines) - 1), line_numbers)
        return array_join(transform(keep_indices, lambda i: all_lines[i]), "\n")

    return when(
        size(line_numbers) > 0, let(lines(text), join_remaining_lines)
    ).otherwise(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key(*content_cols: Column | str) -> Column:
    """Build a document join and sort key from the id (nulls last) and a content hash.

    The hash is only a tiebreaker for rows with duplicate ids.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return struct(doc_id.alias("id"), F.hash(*content_cols).alias("version"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_by_key(
    docs: DataFrame, join_key: Column, right_df: DataFrame
) -> DataFrame:
    """Left join ``right_df`` onto ``docs``. It must have at most one row per ``key`` value."""
    key_col = unique_column_name(docs, "key")
    value_cols = [column for column in right_df.columns if column != "key"]
    keyed_df = docs.withColumn(key_col, join_key).drop(*value_cols)
    return keyed_df.join(
        right_df.withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = unique_column_name(df, "record")
    # Explode so the struct is evaluated once, rather than again for each filter on its fields.
    df = df.withColumn(temp_col, explode(array(struct_col)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
