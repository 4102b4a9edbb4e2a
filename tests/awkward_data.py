"""Generate a small, dense synthetic extract with frequent ties, nulls and window boundary cases.

Timestamps fall on a five-day grid with up to one second of jitter, so gaps of exactly 30, 180 and
365 days are common. The data is skewed: one patient accounts for a third of the rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    CODE_LISTS,
    patient,
    make_raw_tables,
    result,
    make_stay,
    make_string_table,
)
from wardmetrics.rules import DIASTOLIC, HBA1C, SYSTOLIC

_BASE_TIMESTAMP = datetime(2017, 11, 5, 2, 30)
_PATIENTS = [f"p{i}" for i in range(24)]
_PATIENT_REFERENCES = [*_PATIENTS, *["p0"] * 13, None, "", "stranger"]
_ENCOUNTER_CLASSES = [*["inpatient"] * 6, "emergency", "emergency", "Inpatient", None]
_CONDITION_CODES = ["dm", "htn", "lung", "dm "]


class _RandomDataGenerator(random.Random):
    def moment(self, steps: int = 240) -> datetime:
        return _BASE_TIMESTAMP + timedelta(days=5 * self.randrange(steps))

    def time(self, timestamp: datetime) -> str | None:
        if self.random() < 0.04:
            return self.choice([None, ""])
        timestamp += timedelta(seconds=self.choice([0, 0, 0, 0, 1, -1]))
        return timestamp.isoformat() + self.choice(["Z", "Z", "", "-05:00"])

    def day(self) -> str | None:
        return None if self.random() < 0.1 else self.moment().date().isoformat()

    def span(self, steps: int = 240) -> tuple[str | None, str | None]:
        start = self.moment(steps)
        duration = timedelta(days=self.choice([0, 0, 5, 5, 5, 10, 30, 35, -5]))
        return self.time(start), self.time(start + duration)

    def who(self) -> str | None:
        return self.choice(_PATIENT_REFERENCES)

    def link(self) -> dict:
        encounter_id = None if self.random() < 0.1 else f"e{self.randrange(950)}"
        return {"patient": self.who(), "encounter": encounter_id}

    def encounter(self, index: int, steps: int = 240) -> dict:
        return make_stay(
            f"e{index}",
            self.who(),
            *self.span(steps),
            encounterclass=self.choice(_ENCOUNTER_CLASSES),
            description=self.choice([*["Admitted"] * 6, "Booked", "booked", None]),
            organization=self.choice(["m1", "m2", "elsewhere", None]),
            provider=self.choice(["m1", "m3"]),
            payer=self.choice(["m2", ""]),
            total_claim_cost=self.choice(["10.50", "10.50", "-3.25", "99000.01", None]),
        )


def write_edge_case_extract(output_dir: Path, seed: int = 1) -> None:
    """Write the synthetic tables to ``output_dir`` as Parquet files."""
    rng = _RandomDataGenerator(seed)

    def shuffle_with_duplicates(rows: list) -> list:
        return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))

    patients = [
        patient(
            patient_id,
            born=rng.choice(
                ["1934-12-31", "1944-01-01", "1970-05-05", "2001-12-31", None]
            ),
            deathdate=rng.choice([None, "", rng.day()]) if patient_id != "p0" else None,
            gender=rng.choice(["F", "M", "F", "M", "f", None]),
            race=rng.choice(["white", "White", None]),
        )
        for patient_id in _PATIENTS
    ]
    values_by_code = {
        HBA1C: "7.9 8.0 9.0 9.1 n/a",
        SYSTOLIC: "120 139 140 --",
        DIASTOLIC: "70 89 90 7,2",
    }
    observations = [
        result(
            rng.who(),
            rng.time(timestamp),
            code,
            rng.choice(values_by_code[code].split()),
        )
        | foreign_keys
        for timestamp, foreign_keys in ((rng.moment(), rng.link()) for _ in range(400))
        for code in rng.choices(list(values_by_code), k=4)
    ]
    tables = make_raw_tables(
        code_lists=[
            *CODE_LISTS,
            CODE_LISTS[0],
            {**CODE_LISTS[0], "category": "heart_failure"},
        ],
        patients=shuffle_with_duplicates(patients),
        encounters=shuffle_with_duplicates([rng.encounter(i) for i in range(900)]),
        conditions=shuffle_with_duplicates(
            [
                {**rng.link(), "start": rng.day(), "code": rng.choice(_CONDITION_CODES)}
                for _ in range(120)
            ]
        ),
        observations=shuffle_with_duplicates(observations),
        medications=shuffle_with_duplicates(
            [rng.link() | dict(zip(("start", "stop"), rng.span())) for _ in range(600)]
        ),
        procedures=shuffle_with_duplicates(
            [
                {**rng.link(), "code": rng.choice(["chemo", "dialysis", None])}
                for _ in range(250)
            ]
        ),
    )
    dimension_rows = [
        {"id": "m1", "name": "Same"},
        {"id": "m2", "name": "Same"},
        {"id": "m3", "name": ""},
    ]
    for name in ("raw_organizations", "raw_providers", "raw_payers"):
        tables[name] = make_string_table(["id", "name"], dimension_rows)

    revisions = [
        {
            "revision_id": revision_id,
            "revised_at": datetime(2021, 6, rng.randint(1, 3)),
            "voided": rng.random() < 0.3,
            **rng.encounter(rng.randrange(885, 905), steps=260),
        }
        for revision_id in range(30)
    ]
    revision_fields = {
        "revision_id": pa.int64(),
        "revised_at": pa.timestamp("us"),
        "voided": pa.bool_(),
    }
    schema = pa.schema([*revision_fields.items(), *tables["raw_encounters"].schema])
    tables["encounter_revisions"] = pa.Table.from_pylist(
        shuffle_with_duplicates(revisions), schema
    )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
