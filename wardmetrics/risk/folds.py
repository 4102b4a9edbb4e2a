"""Patient-grouped cross-validation folds, balanced by stay and readmission counts."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, row_number, xxhash64

from wardmetrics.functions.numbers import sum_or_zero
from wardmetrics.operators.frames import literal_table
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.sources.scratch import checkpoint

FOLDS = 5
SEED = 42

# Patients with more than this fraction of all stays or all readmissions are assigned greedily.
# There are at most 2 / HEAVY_PATIENT_FRACTION such patients.
HEAVY_PATIENT_FRACTION = 0.001

PATIENTS_PER_PILE = 20_000


def assign_folds(
    stays_df: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column. The input needs ``patient_id`` and ``label`` and should be persisted.

    Patients are hashed into buckets of bounded size, sorted within each bucket by readmission and
    stay counts, and assigned round-robin. The few patients large enough to skew the folds are
    assigned greedily. The result depends only on the data and seed, not row order or partitioning.
    """
    patients = checkpoint(
        stays_df.groupBy("patient_id")
        .agg(count("*").alias("stays"), F.sum("label").alias("readmissions"))
        .withColumn("draw", xxhash64(lit(seed), "patient_id"))
    )
    ((num_patients, total_stays, total_readmissions),) = patients.agg(
        count("*"), sum_or_zero("stays"), sum_or_zero("readmissions")
    ).collect()
    is_heavy = (col("stays") > HEAVY_PATIENT_FRACTION * total_stays) | (
        col("readmissions") > HEAVY_PATIENT_FRACTION * total_readmissions
    )

    bucket = pmod("draw", lit(num_patients // PATIENTS_PER_PILE + 1))
    bucket_window = Window.partitionBy(bucket).orderBy(
        "readmissions", "stays", "draw", "patient_id"
    )
    fold_expr = (row_number().over(bucket_window) + bucket) % num_folds
    round_robin_df = patients.filter(~is_heavy).select(
        "patient_id", fold_expr.cast("int").alias("fold")
    )

    greedy_assignments = _assign_folds_greedily(
        patients.filter(is_heavy).collect(), num_folds
    )
    greedy_df = literal_table(
        stays_df.sparkSession, greedy_assignments, round_robin_df.schema
    )
    hot_keys = HotKeys.find(stays_df, "patient_id")
    joined_df = hot_keys.join(
        stays_df,
        round_robin_df.unionByName(greedy_df),
        "patient_id",
        "inner",
        "encounter_id",
    )
    return joined_df.select(*stays_df.columns, "fold")


def _assign_folds_greedily(
    patients: Sequence[Row], num_folds: int
) -> Iterator[tuple[str, int]]:
    """Assign each patient to the fold whose squared stay and readmission loads increase least."""
    max_stays = max((patient.stays for patient in patients), default=1)
    max_readmissions = (
        max((patient.readmissions for patient in patients), default=0) or 1
    )
    patient_loads = [
        (
            patient.stays / max_stays,
            patient.readmissions / max_readmissions,
            patient.draw,
            patient.patient_id,
        )
        for patient in patients
    ]
    fold_loads = [(0.0, 0.0)] * num_folds
    for stays, readmissions, _, patient_id in sorted(
        patient_loads, key=lambda p: (-p[0] - p[1], p[2:])
    ):
        marginal_costs = [
            stays * fold_stays + readmissions * fold_readmissions
            for fold_stays, fold_readmissions in fold_loads
        ]
        fold = marginal_costs.index(min(marginal_costs))
        fold_loads[fold] = (
            fold_loads[fold][0] + stays,
            fold_loads[fold][1] + readmissions,
        )
        yield patient_id, fold
