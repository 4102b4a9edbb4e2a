"""Apply the ``encounter_revisions`` table of ``data_dir`` to its extract, in scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.measures.yearly import quality_measures
from wardmetrics.revisions.encounters import (
    EncounterStore,
    revised_extract,
    split_by_time,
)
from wardmetrics.revisions.mart import MartStore
from wardmetrics.revisions.restatement import compare_measures
from wardmetrics.sources.scratch import scratch_folder
from wardmetrics.staging.extract import Extract

BACKLOG_BATCHES = 2


def _new_store(spark: SparkSession, extract: Extract) -> EncounterStore:
    store = EncounterStore(spark, scratch_folder(spark, "encounters"))
    store.initialize(extract)
    return store


def merge_encounter_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the encounters, merge the backlog of revisions in batches and read the table back."""
    extract = Extract.read(spark, data_dir)
    encounter_store = _new_store(spark, extract)
    for batch_df in split_by_time(extract.raw["encounter_revisions"], BACKLOG_BATCHES):
        encounter_store.apply(batch_df)
    return encounter_store.read()


def refresh_readmission_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the readmission mart, refresh it incrementally with the revisions and return it."""
    extract = Extract.read(spark, data_dir)
    encounter_store = _new_store(spark, extract)
    mart_store = MartStore(spark, scratch_folder(spark, "mart"))
    mart_store.refresh(extract, encounter_store)
    encounter_store.apply(extract.raw["encounter_revisions"])
    mart_store.refresh(extract, encounter_store)
    return mart_store.read()


def measure_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the yearly measures before and after the revisions."""
    extract = Extract.read(spark, data_dir)
    published_df = quality_measures(extract)
    revised = revised_extract(extract, extract.raw["encounter_revisions"])
    return compare_measures(published_df, quality_measures(revised))
