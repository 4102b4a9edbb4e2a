"""The yearly quality measures.

Each measure is defined once, as contribution rows that hold a ``numerator`` and a
``denominator`` for one patient and year. The mart sums them by year, and the demographic
breakdown sums the same rows by stratum, so the two always reconcile.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when, year

from wardmetrics.functions.numbers import round_scaled
from wardmetrics.measures.population import (
    PATIENT_YEAR,
    active_patients,
    condition_cohorts,
)
from wardmetrics.measures.readings import READING_VALUES, latest_readings
from wardmetrics.operators.frames import explode_named_values, union_all
from wardmetrics.readmissions.history import chronic_onsets
from wardmetrics.readmissions.mart import READMITTED, readmission_outcomes
from wardmetrics.rules import DEFAULT_RULES, DIABETES, EMERGENCY, HYPERTENSION, Rules
from wardmetrics.staging.extract import Extract

# Published measure ids.
READMISSION = "readmission_30d_unplanned"
ED_UTILIZATION = "ed_visits_per_1000_patients"
HBA1C_POOR_CONTROL = "hba1c_poor_control_gt9"
HBA1C_CONTROL = "hba1c_control_lt8"
BP_CONTROL = "bp_control_lt140_90"
MEASURE_IDS = (
    READMISSION,
    ED_UTILIZATION,
    HBA1C_POOR_CONTROL,
    HBA1C_CONTROL,
    BP_CONTROL,
)

PROPORTION = "proportion"
PER_1000 = "per_1000"

MEASURE_KEY = ["measure_id", "measurement_year"]
DEMOGRAPHICS = ("gender", "race", "ethnicity", "state", "county")


def rate_per_1000() -> Column:
    """Compute ``numerator`` per 1,000 of ``denominator``, rounded to one decimal place."""
    return round_scaled(try_divide(col("numerator") * 1000, "denominator"), 1)


def _rate() -> Column:
    proportion = round_scaled(try_divide("numerator", "denominator"), 4)
    return when(col("measure_id") == ED_UTILIZATION, rate_per_1000()).otherwise(
        proportion
    )


def _build_contributions(
    df: DataFrame, measure_id: str, numerator: str, denominator: str
) -> DataFrame:
    """Build one contribution per input row. The three string arguments are SQL expressions."""
    return df.selectExpr(
        f"{measure_id} AS measure_id",
        *PATIENT_YEAR,
        f"int({numerator}) AS numerator",
        f"int({denominator}) AS denominator",
    )


def _sum_contributions(contributions: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("numerator", "denominator")]
    return contributions.groupBy(*MEASURE_KEY, *keys).agg(*sums)


def readmission_contributions(index_stays: DataFrame) -> DataFrame:
    """Build contributions for readmitted stays over index stays, by discharge year."""
    stays = index_stays.withColumn("measurement_year", year("discharged_at"))
    return _build_contributions(
        stays, f"'{READMISSION}'", numerator=READMITTED, denominator="1"
    )


def ed_contributions(extract: Extract) -> DataFrame:
    """Build contributions for ED visits over active patients, including unknown and deceased."""
    visits = extract.encounters(EMERGENCY).withColumn(
        "measurement_year", year("started_at")
    )
    measure_id = f"'{ED_UTILIZATION}'"
    return _build_contributions(
        visits, measure_id, numerator="1", denominator="0"
    ).unionByName(
        _build_contributions(
            active_patients(extract), measure_id, numerator="0", denominator="1"
        )
    )


def _cohorts_with_readings(
    extract: Extract, onsets: DataFrame, rules: Rules, *groups: str
) -> DataFrame:
    """Left join cohort members to their latest reading of the year, null if there is none."""
    reading_sql = {
        group: f"if(condition_group = '{group}', {group}, NULL)" for group in groups
    }
    times = ", ".join(f"{reading_sql[group]}.observed_at" for group in groups)
    values = [
        f"{reading_sql[g]}.{name} AS {name}"
        for g in groups
        for name in READING_VALUES[g]
    ]
    return (
        condition_cohorts(extract, onsets, rules)
        .filter(col("condition_group").isin(*groups))
        .join(latest_readings(extract, *groups), PATIENT_YEAR, "left")
        .selectExpr(
            "condition_group",
            *PATIENT_YEAR,
            f"coalesce({times}) AS observed_at",
            *values,
        )
    )


def _numerator_conditions(rules: Rules) -> Mapping[str, Mapping[str, Column]]:
    """Return the numerator condition for each cohort and measure.

    Members with no reading count as poorly controlled, so skipping tests cannot improve a rate.
    """
    a1c = col("a1c")
    bp_in_range = (col("systolic") < rules.systolic_below) & (
        col("diastolic") < rules.diastolic_below
    )
    return {
        DIABETES: {
            HBA1C_POOR_CONTROL: coalesce(a1c > rules.hba1c_poor_above, lit(True)),
            HBA1C_CONTROL: coalesce(a1c < rules.hba1c_controlled_below, lit(False)),
        },
        HYPERTENSION: {BP_CONTROL: coalesce(bp_in_range, lit(False))},
    }


def control_contributions(
    extract: Extract, onsets: DataFrame, rules: Rules, *groups: str
) -> DataFrame:
    """Build contributions for members meeting each numerator condition over all cohort members."""
    conditions = {
        measure_id: when(col("condition_group") == group, condition)
        for group, group_conditions in _numerator_conditions(rules).items()
        if group in groups
        for measure_id, condition in group_conditions.items()
    }
    evaluated = (
        _cohorts_with_readings(extract, onsets, rules, *groups)
        .select(*PATIENT_YEAR, explode_named_values(conditions, "measure_id", "met"))
        .filter("met IS NOT NULL")
    )
    return _build_contributions(
        evaluated, "measure_id", numerator="met", denominator="1"
    )


def all_contributions(
    extract: Extract, index_stays: DataFrame, onsets: DataFrame, rules: Rules
) -> DataFrame:
    """Union the contributions to all five measures."""
    return union_all(
        [
            readmission_contributions(index_stays),
            ed_contributions(extract),
            control_contributions(extract, onsets, rules, DIABETES, HYPERTENSION),
        ]
    )


def summarize(contributions: DataFrame, extract: Extract, rules: Rules) -> DataFrame:
    """Aggregate by measure and reported year. Years with no eligible patients are omitted."""
    unit = when(col("measure_id") == ED_UTILIZATION, PER_1000).otherwise(PROPORTION)
    yearly = _sum_contributions(contributions.filter(extract.period.is_reported(rules)))
    return yearly.withColumns({"rate": _rate(), "rate_unit": unit})


def readmission_measure(extract: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the yearly unplanned readmission rate."""
    return summarize(
        readmission_contributions(readmission_outcomes(extract, rules)), extract, rules
    )


def ed_measure(extract: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute yearly emergency visits per 1,000 active patients."""
    return summarize(ed_contributions(extract), extract, rules)


def control_measures(
    extract: Extract, group: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute one cohort's yearly control rates: HbA1c for diabetes, BP for hypertension."""
    extract.prepare("patients", "conditions", "observations", hot_in=())
    contributions = control_contributions(
        extract, chronic_onsets(extract), rules, group
    )
    return summarize(contributions, extract, rules)


def _extract_contributions(extract: Extract, rules: Rules) -> DataFrame:
    extract.prepare("patients", "procedures", "conditions", "observations")
    return all_contributions(
        extract, readmission_outcomes(extract, rules), chronic_onsets(extract), rules
    )


def quality_measures(extract: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute all five measures for every reported year."""
    return summarize(_extract_contributions(extract, rules), extract, rules)


def measures_by_demographics(
    extract: Extract, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stratify measures by each demographic separately. Unknown patients form the null stratum."""
    reported = _extract_contributions(extract, rules).filter(
        extract.period.is_reported(rules)
    )
    enriched = extract.hot_patients().join(
        reported, extract.patients(), "patient_id", "left"
    )
    strata = explode_named_values(
        {name: col(name) for name in DEMOGRAPHICS}, "dimension", "stratum"
    )
    # Pre-aggregate by all demographics so that few rows need to be exploded per dimension.
    stratified = _sum_contributions(enriched, *DEMOGRAPHICS).select("*", strata)
    return _sum_contributions(stratified, "dimension", "stratum").withColumn(
        "rate", _rate()
    )


def care_gaps(extract: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """List cohort members with poor HbA1c control or uncontrolled BP, with the gap reason."""
    extract.prepare("patients", "conditions", "observations", hot_in=())
    conditions = _numerator_conditions(rules)
    has_gap = when(
        col("condition_group") == DIABETES, conditions[DIABETES][HBA1C_POOR_CONTROL]
    ).otherwise(~conditions[HYPERTENSION][BP_CONTROL])
    reason = when(col("observed_at").isNull(), "no_reading").otherwise("out_of_range")
    members = _cohorts_with_readings(
        extract, chronic_onsets(extract), rules, DIABETES, HYPERTENSION
    )
    return members.filter(has_gap & extract.period.is_reported(rules)).select(
        "condition_group",
        "measurement_year",
        "patient_id",
        reason.alias("gap"),
        "observed_at",
        "a1c",
        "systolic",
        "diastolic",
    )
