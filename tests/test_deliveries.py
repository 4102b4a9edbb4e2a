"""Test validation and parsing of delivered files. All file defects are synthetic."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal

from tests.support import assert_same_rows, collect_by_key, make_extract
from wardmetrics.deliveries import comparison, intake, reading
from wardmetrics.operators.frames import literal_table
from wardmetrics.sources.versions import VersionedFolder
from wardmetrics.staging.layouts import ENCOUNTERS, PROCEDURES

HEADER = "START,PATIENT,ENCOUNTER,CODE,DESCRIPTION"
TIME = "2020-01-02T03:04:05Z"


def make_deliveries(spark, table_name, *contents):
    rows = [(file_id, table_name, content) for file_id, content in enumerate(contents)]
    return literal_table(
        spark, rows, "file_id bigint, source_table string, content string"
    )


def make_encounter_csv(*records):
    columns = [field.source for field in ENCOUNTERS.fields]
    rows = [
        columns,
        *([record.get(name, "") for name in columns] for record in records),
    ]
    return "\n".join(map(",".join, rows))


def test_assigns_first_matching_status_to_each_file(spark):
    expected = {
        None: ("empty", None, None),
        "": ("empty", None, None),
        "\N{BOM}\r\n\n": ("empty", None, None),
        HEADER: ("ok", 5, 0),
        f'\N{BOM}\n{HEADER}\r\n\r\n,,,,"a\r\n\r\nb"\r\n,,,,': ("ok", 5, 2),
        f'{HEADER}\n,,,,"cut off': ("malformed", None, None),
        f"{HEADER}\n,,,,,\n": ("malformed", None, None),
        f"{HEADER}\n \n": ("malformed", None, None),
        '"': ("malformed", None, None),
        "PATIENT,CODE\n1\n": ("malformed", None, None),
        "STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION,\n,,,,,\n": ("incomplete", 6, 1),
    }
    files_df = make_deliveries(spark, "procedures", *expected)
    statuses_df = reading.get_file_statuses(reading.parse_files(files_df))
    actual = collect_by_key(
        statuses_df, "file_id", "status", "header_fields", "record_count"
    )
    assert actual == dict(enumerate(expected.values()))
    assert (
        reading.parse_files(make_deliveries(spark, "payers", HEADER)).first().status
        == "incomplete"
    )


def test_maps_fields_by_header_and_preserves_values(spark):
    long_note = 'say ""so"",\n' * 20_000
    files_df = make_deliveries(
        spark,
        "procedures",
        'code,"Description",x,CODE,encounter,patient,date\r\n'
        f' 07 ,"{long_note}",,no,"",\\,{TIME}\r\n',
    )
    (record,) = reading.extract_file_records(
        reading.parse_files(files_df), PROCEDURES
    ).collect()
    assert record == (0, "\\", None, TIME, " 07 ", long_note.replace('""', '"'), "date")


def test_csv_writer_output_round_trips(spark):
    rng, contents, expected = random.Random(6), [], []
    columns = [field.source for field in PROCEDURES.fields]
    for file_id in range(200):
        records = [
            {
                name: "".join(rng.choices('a ,"\r\n\\é🙂', k=rng.randrange(4)))
                for name in columns
            }
            for _ in range(rng.randrange(4))
        ]
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample([*columns, "extra"], len(columns) + 1),
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writeheader()
        writer.writerows(records)
        contents.append(buffer.getvalue())
        expected += [
            (file_id, *(v or None for v in record.values()), "start")
            for record in records
        ]
    parsed_df = reading.parse_files(make_deliveries(spark, "procedures", *contents))
    assert_same_rows(
        reading.extract_file_records(parsed_df, PROCEDURES).collect(), expected
    )


def test_quarantines_invalid_procedure_files_and_records(spark, tmp_path):
    files_df = make_deliveries(
        spark,
        "procedures",
        f"DATE,{HEADER}\n{TIME},,no start,,,\nbad,{TIME},fine,,,\n,2019-02-30T09:15:00Z,bad,,,",
        f"DATE,PATIENT,ENCOUNTER,CODE,DESCRIPTION\n{TIME},older,,,\nsoon,x,,,\nsoon,y,,,",
        f"{HEADER}\n{TIME},in a ragged file,,,\n,",
    )
    quarantine = VersionedFolder(spark, str(tmp_path))
    staged_df = intake.stage_procedure_files(files_df, quarantine)
    assert collect_by_key(staged_df, "patient_id", "performed_at", "time_column") == {
        "no start": (None, "start"),
        "fine": (datetime(2020, 1, 2, 3, 4, 5), "start"),
        "older": (datetime(2020, 1, 2, 3, 4, 5), "date"),
    }
    assert collect_by_key(
        quarantine["rejected_procedures_files"], "file_id", "status"
    ) == {2: "malformed"}
    assert set(
        collect_by_key(quarantine["quarantined_procedures"], "patient", "start")
    ) == {"bad", "x", "y"}
    assert_same_rows(
        intake.list_typing_errors(files_df).collect(),
        [(0, "start", "2019-02-30T09:15:00Z", 1), (1, "date", "soon", 2)],
    )


def test_second_ingestion_supersedes_quarantine_and_retains_previous_version(
    spark, tmp_path
):
    for files_df in make_deliveries(spark, "procedures", ""), make_deliveries(
        spark, "procedures", HEADER, ""
    ):
        intake.ingest_deliveries(
            files_df, PROCEDURES, VersionedFolder(spark, str(tmp_path))
        )
    quarantine = VersionedFolder(spark, str(tmp_path))
    assert [
        row.file_id for row in quarantine["rejected_procedures_files"].collect()
    ] == [1]
    assert [
        row.file_id for row in spark.read.parquet(*quarantine.superseded()).collect()
    ] == [0]


def test_reconciles_files_with_warehouse(spark):
    encounter = {"id": "e", "total_claim_cost": "10.10", "reasoncode": ""}
    raw_df = make_extract(spark, encounters=[encounter, encounter]).raw[
        "raw_encounters"
    ]
    files_df = make_deliveries(
        spark,
        "encounters",
        make_encounter_csv(),
        make_encounter_csv(encounter, encounter),
        make_encounter_csv(
            {**encounter, "total_claim_cost": "10.11", "payer": "other"}
        ),
        make_encounter_csv({**encounter, "total_claim_cost": "1.01E1"}),
        make_encounter_csv(
            {"id": "lost", "total_claim_cost": "pending"}, {"code": "no id"}
        ),
    )
    totals_df = comparison.compare_file_totals(files_df, raw_df)
    assert collect_by_key(
        totals_df, "file_id", "csv_rows", "found_rows", "abs_diff", "passed"
    ) == {
        0: (0, 0, 0, True),
        1: (2, 2, 0, True),
        2: (1, 1, Decimal("0.01"), False),
        3: (1, 1, 0, True),
        4: (2, 0, 0, False),
    }
    assert_same_rows(
        comparison.find_record_differences(files_df, raw_df).collect(),
        [
            (2, "e", "total_claim_cost"),
            (2, "e", "payer"),
            (3, "e", "total_claim_cost"),
            (4, "lost", "missing"),
        ],
    )


def test_reports_and_quarantines_malformed_timestamps_of_valid_length(spark, tmp_path):
    timestamps = ["12019-03-10T2:30:00Z", "2019-3-10T2:30:00.1Z"]
    files_df = make_deliveries(
        spark, "procedures", "\n".join([HEADER, *(f"{ts},,,," for ts in timestamps)])
    )
    quarantine = VersionedFolder(spark, str(tmp_path))
    assert intake.stage_procedure_files(files_df, quarantine).collect() == []
    assert (
        sorted(row.start for row in quarantine["quarantined_procedures"].collect())
        == timestamps
    )
    assert (
        sorted(row.bad_value for row in intake.list_typing_errors(files_df).collect())
        == timestamps
    )
