"""Count CSV records using an algorithm that is independent of the loader.

The loader pairs up quotes. Here a quote opens a field only as its first character, and any quote in
an unquoted field is stray: literal text that never merges records. The parser is a state machine
with three modes: between records, inside a quoted field, or inside a quoted field in a record that
has a stray quote.

Only blank lines and lines with a quote or carriage return are parsed; the rest are just counted.
Partial counts are computed per file block for all three possible starting modes, then combined in
block order. No text is shuffled, and a file of any size is counted in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    instr,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

COUNT_COLUMNS = ("csv_rows", "multiline_rows", "stray_quote_rows")

_BETWEEN, _INSIDE, _INSIDE_AFTER_STRAY = _MODES = range(3)
_OPEN_FIELD_PATTERN = r'(?<![^,])"(?:[^"]+|"")*+'
# Each pattern scans from quote to quote and matches when it reaches one that it cannot skip.
_STRAY_QUOTE_PATTERN = rf'^(?:[^"]+|{_OPEN_FIELD_PATTERN}"?)*+"'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:[^"]+|{_OPEN_FIELD_PATTERN}"|(?<=[^,])")*+"'


def _parse_quote_state(line: Column) -> Column:
    """Flag unclosed and stray quotes in a line, assuming it begins at the start of a field."""
    has_unclosed = line.rlike(_UNCLOSED_QUOTE_PATTERN)
    has_stray = line.rlike(_STRAY_QUOTE_PATTERN)
    return struct(has_unclosed.alias("stays_open"), has_stray.alias("stray"))


def _special_line_flags(line: Column) -> Column:
    """Return parse flags if the line is blank or has a quote or embedded CR, otherwise null."""
    is_blank = line.isin("", "\r")
    has_embedded_cr = line.contains("\r") & (instr(line, "\r") < length(line))
    flags = struct(
        "number",
        is_blank.alias("blank"),
        has_embedded_cr.alias("has_return"),
        _parse_quote_state(line).alias("fresh"),
        _parse_quote_state(concat(lit('"'), line)).alias("continued"),
    )
    return when(is_blank | line.contains('"') | has_embedded_cr, flags)


def _make_scan_state(mode: Column, next_line_number: Column, *counts: Column) -> Column:
    fields = zip(
        ("mode", "reached", *COUNT_COLUMNS),
        (mode, next_line_number, *counts),
        strict=True,
    )
    return struct(*(value.cast("long").alias(name) for name, value in fields))


def _skip_plain_lines(tally: Column, line_number: Column) -> Column:
    """Count the plain lines before ``line_number`` as records, unless inside a quoted field."""
    record_count = when(tally.mode == _BETWEEN, line_number - tally.reached).otherwise(
        0
    )
    return tally.withField("csv_rows", tally.csv_rows + record_count)


def _accumulate_line(tally: Column, line: Column) -> Column:
    starts_record = tally.mode == _BETWEEN
    quote_state = when(starts_record, line.fresh).otherwise(line.continued)
    ends_record = ~quote_state.stays_open
    has_stray = quote_state.stray | (tally.mode == _INSIDE_AFTER_STRAY)
    return _make_scan_state(
        when(ends_record, _BETWEEN)
        .when(has_stray, _INSIDE_AFTER_STRAY)
        .otherwise(_INSIDE),
        line.number + 1,
        _skip_plain_lines(tally, line.number).csv_rows
        + (ends_record & ~line.blank).cast("long"),
        tally.multiline_rows
        + (ends_record & (~starts_record | line.has_return)).cast("long"),
        tally.stray_quote_rows + (ends_record & has_stray).cast("long"),
    )


def _accumulate_block(tally: Column, block: Column) -> Column:
    block_tally = block.tallies[tally.mode]
    return _make_scan_state(
        block_tally.mode,
        block_tally.reached,
        *(tally[name] + block_tally[name] for name in COUNT_COLUMNS),
    )


def count_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row of ``COUNT_COLUMNS`` for a CSV file or folder with LF or CRLF line endings.

    The counts are total records, records with CR or LF inside a field, and records with a stray
    quote. Blank lines and each file's one-line header are excluded. A truncated record counts as one.
    """
    zero_counts = [lit(0)] * len(COUNT_COLUMNS)
    blocks_df = (
        spark.read.text(path, lineSep="\n")
        .select("value", "_metadata.file_path", "_metadata.file_block_start")
        .withColumn("number", monotonically_increasing_id())
        .withColumn("notable", _special_line_flags(col("value")))
        .groupBy("file_path", "file_block_start")
        .agg(
            F.min("number").alias("first"),
            (F.max("number") + 1).alias("end"),
            sort_array(collect_list("notable")).alias("lines"),
        )
    )

    def scan_block(start_mode: Column) -> Column:
        initial_state = _make_scan_state(start_mode, col("first"), *zero_counts)
        return aggregate(
            "lines",
            initial_state,
            _accumulate_line,
            lambda acc: _skip_plain_lines(acc, col("end")),
        )

    tallies = transform(lit([*_MODES]), scan_block).alias("tallies")
    sorted_blocks = sort_array(collect_list("block"))
    file_tally = aggregate(
        sorted_blocks,
        _make_scan_state(lit(_BETWEEN), lit(0), *zero_counts),
        _accumulate_block,
    )
    truncated_count = (col("mode") != _BETWEEN).cast("long")
    return (
        blocks_df.select(
            "file_path", struct("file_block_start", tallies).alias("block")
        )
        .groupBy("file_path")
        .agg(file_tally.alias("file"))
        .select("file.*")
        .withColumn("csv_rows", greatest(col("csv_rows") + truncated_count - 1, lit(0)))
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS))
    )
