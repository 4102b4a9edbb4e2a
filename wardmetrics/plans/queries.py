"""Warehouse jobs that read the raw tables in ``data_dir`` and write to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardmetrics.measures import yearly
from wardmetrics.operators.frames import union_all
from wardmetrics.plans import build, quarantine
from wardmetrics.plans.model import publish_risk_report
from wardmetrics.plans.warehouse import INTERMEDIATE, MARTS, Warehouse
from wardmetrics.readmissions import mart
from wardmetrics.readmissions.code_review import code_usage
from wardmetrics.readmissions.history import chronic_onsets
from wardmetrics.readmissions.stays import inpatient_stays
from wardmetrics.rules import DEFAULT_RULES, Rules
from wardmetrics.sources.tables import TableFolder
from wardmetrics.staging.extract import Extract


def readmission_mart(
    spark: SparkSession,
    data_dir: str,
    window_days: int = DEFAULT_RULES.readmission_window_days,
) -> DataFrame:
    """Write and validate the mart of index stays with their history and readmission flag."""
    rules = Rules(readmission_window_days=window_days)
    extract = Extract.read(spark, data_dir)
    tables = TableFolder.temporary(spark, "marts")
    extract.prepare(
        "patients", "procedures", "conditions", hot_in=("encounters", "medications")
    )
    stays_df = tables.add(build.STAYS.name, inpatient_stays(extract, rules))
    mart_df = mart.assemble_mart(stays_df, chronic_onsets(extract), extract, rules)
    stored_df = tables.add(build.READMISSIONS.name, mart_df)
    build.check_marts(
        {build.STAYS.name: stays_df, build.READMISSIONS.name: stored_df}, rules
    )
    return stored_df


def quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the mart of all five measures for every complete year."""
    measures_df = yearly.quality_measures(Extract.read(spark, data_dir))
    stored_df = TableFolder.temporary(spark, "marts").add(
        build.MEASURES.name, measures_df
    )
    build.check_marts({build.MEASURES.name: stored_df}, DEFAULT_RULES)
    return stored_df


def load_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three code lists and return the number of source rows matching each entry."""
    extract = Extract.read(spark, data_dir)
    published = build.publish_code_lists(
        extract.raw["code_lists"], Warehouse.temporary(spark)
    )
    return code_usage(union_all(published.values()), extract)


def _build_summary(spark: SparkSession, data_dir: str, strict: bool) -> DataFrame:
    raw = TableFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return build.Build(raw, raw["code_lists"], warehouse, strict=strict).run().summary()


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all thirteen relations and return their row counts and failed check counts."""
    summary_df = _build_summary(spark, data_dir, strict=False)
    return summary_df.select("layer", "relation", "kind", "row_count", "failed_checks")


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict build and report which tables were built or skipped due to failed checks."""
    summary_df = _build_summary(spark, data_dir, strict=True)
    tables_df = summary_df.filter(col("layer").isin(INTERMEDIATE, MARTS))
    return tables_df.select("relation", "status", "blocking_checks", "row_count")


def quarantine_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows, run a strict build on the rest and count rows by outcome."""
    raw = TableFolder(spark, data_dir)
    return quarantine.quarantine_and_publish(
        raw, raw["code_lists"], Warehouse.temporary(spark)
    )


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate both risk models, publish the report and return each model's metrics."""
    mart_df = mart.readmission_mart(Extract.read(spark, data_dir))
    return publish_risk_report(mart_df, Warehouse.temporary(spark))
