"""Queries over the delivered files in the ``extract_files`` table of ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.deliveries import comparison, intake, reading
from wardmetrics.sources.tables import TableFolder
from wardmetrics.sources.versions import VersionedFolder
from wardmetrics.staging.layouts import ENCOUNTERS


def inspect_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status and field and record counts as a pre-load check."""
    return reading.get_file_statuses(
        reading.parse_files(TableFolder(spark, data_dir)["extract_files"])
    )


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all accepted encounter files into one DataFrame of strings, in export column order."""
    deliveries = TableFolder(spark, data_dir)["extract_files"]
    records = intake.ingest_deliveries(
        deliveries, ENCOUNTERS, VersionedFolder.temporary(spark, "review")
    )
    leading_columns = ["file_id", "id", "start", "stop"]
    return records.select(
        *leading_columns,
        *(name for name in records.columns if name not in leading_columns)
    )


def stage_procedure_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records from all accepted procedure files, regardless of export version."""
    deliveries = TableFolder(spark, data_dir)["extract_files"]
    return intake.stage_procedure_files(
        deliveries, VersionedFolder.temporary(spark, "review")
    )


def find_typing_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all unparseable timestamps and amounts by file, so senders can fix them all at once."""
    return intake.list_typing_errors(TableFolder(spark, data_dir)["extract_files"])


def reconcile_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each encounter file's record count and claim total against the warehouse."""
    tables = TableFolder(spark, data_dir)
    return comparison.compare_file_totals(
        tables["extract_files"], tables["raw_encounters"]
    )


def reconcile_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered encounter records that are missing or different in the warehouse."""
    tables = TableFolder(spark, data_dir)
    return comparison.find_record_differences(
        tables["extract_files"], tables["raw_encounters"]
    )
