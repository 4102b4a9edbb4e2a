"""Clinical constants and configurable thresholds shared by all measures."""

from dataclasses import dataclass

# Encounter classes, matching the values in the extract.
INPATIENT = "inpatient"
EMERGENCY = "emergency"
ENCOUNTER_CLASSES = (
    "ambulatory",
    EMERGENCY,
    INPATIENT,
    "outpatient",
    "urgentcare",
    "wellness",
)

# Chronic condition groups, matching the categories in the chronic-condition code list.
DIABETES = "diabetes"
HYPERTENSION = "hypertension"
CONDITION_GROUPS = (
    DIABETES,
    HYPERTENSION,
    "heart_failure",
    "coronary_heart_disease",
    "chronic_kidney_disease",
    "copd",
)

# LOINC codes for the observations used by the measures.
HBA1C = "4548-4"
SYSTOLIC = "8480-6"
DIASTOLIC = "8462-4"


@dataclass(frozen=True)
class Rules:
    """Configurable time windows, thresholds and age ranges.

    Column names and measure IDs such as ``readmitted_30d`` reflect the default values. They do not
    change when the defaults are overridden, to avoid breaking downstream consumers of the marts.
    """

    readmission_window_days: int = 30
    acute_limit_days: int = 30
    inpatient_look_back_days: int = 365
    emergency_look_back_days: int = 180
    first_measurement_year: int = 2015
    diabetes_ages: tuple[int, int] = (18, 75)
    hypertension_ages: tuple[int, int] = (18, 85)
    hba1c_poor_above: float = 9.0
    hba1c_controlled_below: float = 8.0
    systolic_below: float = 140.0
    diastolic_below: float = 90.0


DEFAULT_RULES = Rules()
