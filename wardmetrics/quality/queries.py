"""Data quality checks on the extract in ``data_dir``. Failures are reported, never raised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardmetrics.measures.yearly import all_contributions, summarize
from wardmetrics.operators.frames import union_all
from wardmetrics.quality import offenders
from wardmetrics.quality.checks import COLUMN_CHECKS, run_checks
from wardmetrics.quality.links import count_encounter_links
from wardmetrics.readmissions.history import chronic_onsets
from wardmetrics.readmissions.mart import READMITTED, assemble_mart
from wardmetrics.readmissions.stays import inpatient_stays
from wardmetrics.rules import DEFAULT_RULES, ENCOUNTER_CLASSES
from wardmetrics.sources.scratch import checkpoint
from wardmetrics.staging.extract import Extract

_STAGING_PREFIX = "stage_"
_ENCOUNTER_DETAIL_TABLES = ("conditions", "observations", "medications", "procedures")


def _get_staged_table(extract: Extract, relation: str) -> DataFrame:
    return extract.staged(relation.removeprefix(_STAGING_PREFIX))


def _find_staging_violations(
    extract: Extract, check_name: str, value_as: str | None = None
) -> DataFrame:
    """Return violations of the ``check_name`` staging checks, labelled by relation and column."""
    violations = []
    for check in COLUMN_CHECKS:
        if check.name == check_name and check.relation.startswith(_STAGING_PREFIX):
            labels = {"relation": lit(check.relation), "column_name": lit(check.column)}
            df = check.find(
                *(_get_staged_table(extract, name) for name in check.reads)
            ).withColumns(labels)
            violations.append(
                df.withColumnRenamed(check.column, value_as or check.column)
            )
    return union_all(violations)


def _marts_to_check(extract: Extract) -> dict[str, DataFrame]:
    """Build both marts with only the required columns, computing stays and onsets once."""
    extract.prepare(
        "patients", "procedures", "conditions", hot_in=("encounters", "medications")
    )
    onsets = checkpoint(chronic_onsets(extract))
    mart = assemble_mart(inpatient_stays(extract), onsets, extract, DEFAULT_RULES)
    mart = checkpoint(
        mart.select("encounter_id", "patient_id", "discharged_at", READMITTED)
    )
    contributions = all_contributions(extract, mart, onsets, DEFAULT_RULES)
    measures = checkpoint(
        summarize(contributions, extract, DEFAULT_RULES).select("measure_id")
    )
    return {"readmission_mart": mart, "quality_measures": measures}


def column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every declared column check on staging and both marts, and report the failures."""
    extract = Extract.read(spark, data_dir)
    marts = _marts_to_check(extract)
    staged_names = {
        name for check in COLUMN_CHECKS for name in check.reads
    } - marts.keys()
    relations = marts | {
        name: _get_staged_table(extract, name) for name in staged_names
    }
    return run_checks(COLUMN_CHECKS, relations)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate patient and encounter ids, including those from exact duplicate rows."""
    violations = _find_staging_violations(
        Extract.read(spark, data_dir), "unique", value_as="key_value"
    )
    return violations.select("relation", "column_name", "key_value", "occurrences")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per null value in a required staging column."""
    violations = _find_staging_violations(Extract.read(spark, data_dir), "not_null")
    return violations.select("relation", "column_name", "patient_id", "encounter_id")


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient ids in encounters or diagnoses that are missing from the patient table."""
    violations = _find_staging_violations(Extract.read(spark, data_dir), "relationship")
    return violations.select(
        "relation", "patient_id", col("failures").alias("orphan_rows")
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter classes outside the six accepted values, in their original spelling."""
    encounters = Extract.read(spark, data_dir).staged("encounters")
    return offenders.find_unexpected_values(
        encounters, "encounter_class", ENCOUNTER_CLASSES
    )


def check_encounter_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clinical rows linked to an encounter of the same patient, and failures by reason."""
    extract = Extract.read(spark, data_dir)
    detail_tables = {
        _STAGING_PREFIX + table: extract.staged(table)
        for table in _ENCOUNTER_DETAIL_TABLES
    }
    return count_encounter_links(detail_tables, extract.staged("encounters"))
