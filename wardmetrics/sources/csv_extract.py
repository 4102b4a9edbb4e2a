"""Read an extract's CSV exports as DataFrames of string columns.

Each table is at ``<folder>/<table>.csv``: one file, or a folder of files with the same header.
Column names are lowercased and empty fields become null; all other values are preserved exactly.

The same grammar applies regardless of file size. Records end in LF or CRLF, and a field either
contains no quotes or is fully quoted, with inner quotes doubled. Anything else raises an error.
Spark's CSV reader is not used because it cannot split files with multiline fields, rewrites some
embedded line breaks, and accepts stray quotes.
"""

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    lead,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from wardmetrics.concurrency import map_concurrently
from wardmetrics.functions.csv_text import (
    column_names,
    unquote_field_sql,
    has_unbalanced_quotes,
    is_well_formed_record,
    split_fields,
)
from wardmetrics.operators.frames import pin_partitioning, union_all
from wardmetrics.operators.running import running_totals_by_slice
from wardmetrics.sources import files
from wardmetrics.sources.scratch import checkpoint, scratch_folder
from wardmetrics.sources.tables import TableFolder, write_table

_BLANK_LINES = ("", "\r")
_FILE_KEY = ("export", "file")


class MalformedCsvError(ValueError):
    """Raised when a CSV export has a missing header, a stray quote or an unclosed quoted field."""


@dataclass
class _Export:
    """A table's column names, raw lines and parsed multiline records, if any."""

    columns: list[str]
    lines: DataFrame
    joined: DataFrame | None = None


class CsvExtract:
    """Reader for a folder of CSV exports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._prepared: dict[str, _Export] = {}

    def path(self, table: str) -> str:
        """Return the path to the table's CSV file or folder."""
        return f"{self.folder}/{table}.csv"

    def require(self, tables: Sequence[str]) -> None:
        """Raise ``FileNotFoundError`` if any of the tables has no export."""
        missing = [
            table for table in tables if not files.exists(self.spark, self.path(table))
        ]
        if missing:
            raise FileNotFoundError(
                f"No CSV export of {', '.join(missing)} in {self.folder}"
            )

    def fingerprint(self, tables: Sequence[str]) -> int:
        """Hash the tables' file metadata to detect added, removed or rewritten files."""
        self.require(tables)
        files_df = self.spark.read.format("binaryFile").load(
            [self.path(name) for name in tables]
        )
        return files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def prepare(self, tables: Sequence[str]) -> None:
        """Run one shared first pass for the tables instead of one per ``read`` call."""
        self._prepared = dict(zip(tables, self._first_pass(tables)))

    def read(self, table: str) -> DataFrame:
        """The table's records. One with the wrong number of fields fails the first pass.

        Files are read as lines, in blocks. A line that is a whole record is parsed where it is
        read. A first pass sets the few others aside, and only those are shuffled and joined.
        """
        export = self._prepared.get(table) or self._first_pass([table])[0]
        field_exprs = [
            unquote_field_sql(f"fields[{index}]")
            for index in range(len(export.columns))
        ]
        # This filter already excludes headers and checks the field count.
        single_line_df = export.lines.filter(_is_single_line_record(export.columns))
        records_df = single_line_df.select(
            split_fields(_text()).alias("fields")
        ).selectExpr(field_exprs)
        if export.joined is not None:
            records_df = records_df.union(export.joined.selectExpr(field_exprs))
        return records_df.toDF(*export.columns)

    def _open(self, table: str) -> _Export:
        lines_df = self.spark.read.text(self.path(table), lineSep="\n").select(
            "value",
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
        )
        header = lines_df.filter(
            (col("block") == 0) & ~col("value").isin(*_BLANK_LINES)
        ).first()
        if header is None:
            raise MalformedCsvError(f"{self.path(table)} has no header")
        return _Export(
            [name.lower() for name in next(csv.reader([header.value]))], lines_df
        )

    def _first_pass(self, tables: Sequence[str]) -> list[_Export]:
        """Validate the files and assemble multiline records, sharing stages across all tables."""
        exports = map_concurrently(self._open, tables)
        indexed_dfs = [
            _lines_with_position(export, export_id)
            for export_id, export in enumerate(exports)
        ]
        outline_df = _build_line_outline(union_all(indexed_dfs))

        # An embedded line is inside a quoted field but looks like a complete record. It neither
        # opens nor closes a field, so the outline remains valid and is only missing its text.
        def extract_embedded_lines(export_id: int) -> DataFrame:
            export_outline_df = outline_df.filter(col("export") == export_id)
            exports[export_id].lines, embedded_df = _split_embedded_lines(
                indexed_dfs[export_id], export_outline_df
            )
            return embedded_df

        if affected_export_ids := _validate_and_find_embedded_lines(outline_df):
            embedded_df = checkpoint(
                union_all(map_concurrently(extract_embedded_lines, affected_export_ids))
            )
            outline_df = union_all([outline_df, embedded_df])
            _validate_and_find_embedded_lines(outline_df)
        for export_id, assembled_df in _store_assembled_records(
            outline_df, exports
        ).items():
            exports[export_id].joined = assembled_df
        return exports


def _text() -> Column:
    """Strip the trailing carriage return from a CRLF-terminated line or record."""
    value = col("value")
    return when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)


def _is_single_line_record(columns: list[str]) -> Column:
    """Check whether a line parses as a complete, non-header record."""

    def matches_header(text: Column, header_text: str) -> Column:
        return lower(replace(text, lit('"'))) == header_text.replace('"', "")

    header = ",".join(columns)
    fits_header_length = octet_length("value") <= 2 * len(header.encode()) + 2 * len(
        columns
    )
    first_field_matches = matches_header(
        substring_index(_text(), ",", 1), header.partition(",")[0]
    )
    is_header = (
        fits_header_length & first_field_matches & matches_header(_text(), header)
    )
    return (
        ~col("value").isin(*_BLANK_LINES)
        & ~is_header
        & is_well_formed_record(_text(), len(columns))
    )


def _lines_with_position(export: _Export, export_id: int) -> DataFrame:
    """Return an export's lines with a position (``place``) that is deterministic across jobs."""
    indexed_df = pin_partitioning(
        export.lines.withColumn("place", monotonically_increasing_id())
    )
    return indexed_df.withColumns(
        {"export": lit(export_id), "alone": _is_single_line_record(export.columns)}
    )


def _build_line_outline(lines_df: DataFrame) -> DataFrame:
    """Build the outline: a sparse index of lines that tracks quote state.

    For single-line records, only the first and last position in each block is kept, without text.
    All other lines are kept in full.

    A line with an odd number of quotes opens or closes a multiline field, so the per-file running
    count ``toggles`` is odd wherever a field is open. ``filled_lines`` is the running count of the
    non-blank lines kept in full.
    """
    value = col("value")
    flags = {
        "toggles": has_unbalanced_quotes(value),
        "filled_lines": ~value.isin(*_BLANK_LINES),
    }
    retained_line = when(~col("alone"), struct("place", value)).alias("own")
    sparse_df = (
        lines_df.groupBy(*_FILE_KEY, "block", retained_line)
        .agg(array_distinct(array(F.min("place"), F.max("place"))).alias("places"))
        .select(*_FILE_KEY, "block", "own.value", explode("places").alias("place"))
        .withColumns(
            {name: flag.eqNullSafe(True).cast("long") for name, flag in flags.items()}
        )
    )
    aggregations = dict.fromkeys(flags, F.sum)
    cumulative_df = running_totals_by_slice(
        sparse_df, _FILE_KEY, "block", [col("place")], aggregations
    )
    next_position = lead("place").over(
        Window.partitionBy(*_FILE_KEY, "block").orderBy("place")
    )
    # The range of lines up to the next outline entry that were classified as single-line records.
    start = col("place") + isnotnull(value).cast("long")
    end = col("end")
    return checkpoint(
        cumulative_df.withColumn(
            "end", coalesce(next_position, col("place") + 1)
        ).withColumn(
            "decoys_from", when((col("toggles") % 2 == 1) & (start < end), start)
        )
    )


def _validate_and_find_embedded_lines(outline_df: DataFrame) -> list[int]:
    """Raise on malformed files and return the IDs of exports that contain embedded lines."""
    value = col("value")
    ends_in_quotes = col("toggles") % 2 == 1

    def quote_if(condition: Column) -> Column:
        return when(condition, '"').otherwise("")

    balanced_line = concat(
        quote_if(ends_in_quotes != has_unbalanced_quotes(value)),
        _text(),
        quote_if(ends_in_quotes),
    )
    error = (
        when(bool_or(~is_well_formed_record(balanced_line)), "has a stray quote")
        .when(F.max("toggles") % 2 == 1, "has a quote that is never closed")
        .when(
            bool_or(value.isNull() & (col("filled_lines") == 0)), "has another header"
        )
    )
    file_summary_df = outline_df.groupBy(*_FILE_KEY).agg(
        error.alias("fault"), count("decoys_from").alias("n")
    )
    ((error_message, affected_export_ids),) = file_summary_df.selectExpr(
        "min(concat(file, ' ', fault))", "collect_set(if(n > 0, export, NULL))"
    ).collect()
    if error_message:
        raise MalformedCsvError(f"Malformed CSV: {error_message}")
    return affected_export_ids


def _split_embedded_lines(
    lines_df: DataFrame, outline_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split an export into regular lines and embedded lines with the outline's running counts.

    The embedded line positions are materialized so that Spark has size statistics and can
    broadcast them if they are small enough.
    """
    position = explode(sequence("decoys_from", col("end") - 1)).alias("place")
    folder = TableFolder.temporary(lines_df.sparkSession, "decoys")
    positions_df = folder.add(
        "places", outline_df.select(position, "toggles", "filled_lines")
    )
    return lines_df.join(positions_df, "place", "left_anti"), lines_df.join(
        positions_df, "place"
    ).drop("alone")


def _assemble_records(outline_df: DataFrame) -> DataFrame:
    """Assemble the outline's lines into records, setting ``is_header`` on the first of each file."""
    value = col("value")
    is_fragment = (col("toggles") % 2 == 1) | has_unbalanced_quotes(value)
    record_key = when(is_fragment, expr("-((toggles + 1) DIV 2)")).otherwise(
        col("filled_lines")
    )
    sorted_lines = sort_array(collect_list(struct("block", "place", "value")))
    return (
        outline_df.filter(
            value.isNotNull() & (is_fragment | ~value.isin(*_BLANK_LINES))
        )
        .groupBy(*_FILE_KEY, record_key)
        .agg(
            array_join(sorted_lines["value"], "\n").alias("value"),
            (F.min("filled_lines") == 1).alias("is_header"),
        )
        .select("export", _text().alias("text"), "is_header")
    )


def _parse_and_validate_fields(records_df: DataFrame, columns: Column) -> DataFrame:
    """Validate headers and field counts against ``columns`` and return the parsed data records."""
    fields = col("fields")
    is_header = col("is_header")
    header_mismatch = is_header & ~column_names("fields").eqNullSafe(columns)
    field_count_mismatch = size(fields) != size(columns)
    data_record = (
        when(
            header_mismatch,
            raise_error("Malformed CSV: the files have different headers"),
        )
        .when(
            field_count_mismatch, raise_error("Malformed CSV: wrong number of fields")
        )
        .when(~is_header, array(fields))
    )
    parsed_df = records_df.select(
        "export", is_header, split_fields(col("text")).alias("fields")
    )
    return parsed_df.select(explode(data_record).alias("fields"), "export")


def _store_assembled_records(
    outline_df: DataFrame, exports: Sequence[_Export]
) -> dict[int, DataFrame]:
    """Assemble, validate and write the outline's records. Return non-empty results by export ID."""
    spark = outline_df.sparkSession
    export = col("export")
    columns = array(*(lit(csv_export.columns) for csv_export in exports))[export]
    folder = f"{scratch_folder(spark, 'joined')}/records.parquet"
    records_df = write_table(
        _parse_and_validate_fields(_assemble_records(outline_df), columns),
        folder,
        "export",
    )
    partition_dirs = files.list_folder(spark, folder)
    return {
        i: records_df.filter(export == i)
        for i in range(len(exports))
        if f"export={i}" in partition_dirs
    }
