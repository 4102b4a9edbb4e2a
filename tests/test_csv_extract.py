"""Test that CSV exports are read losslessly, whole or in splits, and rejected if malformed."""

import csv
import gzip
import random
from itertools import product

import pytest

from tests.support import assert_same_rows, largest_partition_share, setting, work_done
from wardmetrics.operators.frames import literal_table
from wardmetrics.sources import csv_extract, record_census
from wardmetrics.sources.csv_extract import CsvExtract, MalformedCsvError
from wardmetrics.sources.record_census import count_records

# Synthetic values that CSV readers are known to alter.
EDGE_CASE_VALUES = [
    "007",
    " padded ",
    "NULL",
    "a,b",
    '"',
    '""',
    "back\\",
    '\\"',
    "#",
    "\t",
    None,
]
EDGE_CASE_VALUES += [
    "検査🙂",
    "two\nlines",
    "cr\r\nlf",
    "ends\r",
    "\n\n",
    'x\n1,2,3\n"y"',
    "long " * 400,
]

parametrize_block_size = pytest.mark.usefixtures("block_size")


@pytest.fixture(params=["128m", "7"], ids=["whole", "in blocks"])
def block_size(spark, request):
    with setting(spark, "spark.sql.files.maxPartitionBytes", request.param):
        yield


def write_csv(path, rows, line_end="\n", encoding="utf-8", quoting=csv.QUOTE_MINIMAL):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(rows)


@pytest.mark.parametrize("block", ["128m", "3000"], ids=["whole", "in blocks"])
@pytest.mark.parametrize(
    "dialect",
    [{}, {"line_end": "\r\n"}, {"encoding": "utf-8-sig", "quoting": csv.QUOTE_ALL}],
)
def test_edge_case_values_round_trip(spark, tmp_path, block, dialect):
    rng = random.Random(1)
    rows = [rng.choices(EDGE_CASE_VALUES, k=3) for _ in range(200)] + [[None] * 3] * 2
    write_csv(tmp_path / "notes.csv", [["Id", "A.B", "NOTE"], *rows], **dialect)
    with setting(spark, "spark.sql.files.maxPartitionBytes", block):
        df = CsvExtract(spark, str(tmp_path)).read("notes")
        assert df.columns == ["id", "a.b", "note"]
        assert_same_rows(df.collect(), rows)
        assert df.count() == len(rows)
        num_multiline = sum(
            any({"\r", "\n"} & set(value or "") for value in row) for row in rows
        )
        assert count_records(spark, str(tmp_path / "notes.csv")).first() == (
            len(rows),
            num_multiline,
            0,
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("note", ['a "quoted", plain note', "a lone\rreturn"])
def test_large_file_is_split_across_partitions(
    spark, many_slices, tmp_path, line_end, note
):
    rows = [(str(i), note) for i in range(1000)]
    write_csv(tmp_path / "t.csv", [("A", "B"), *rows], line_end, "utf-8-sig")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        df = CsvExtract(spark, str(tmp_path)).read("t")
        assert largest_partition_share(df) < 0.35
        assert_same_rows(df.collect(), rows)


@parametrize_block_size
def test_reads_table_from_directory(spark, tmp_path):
    table_dir = tmp_path / "t.csv"
    write_csv(table_dir / "a.csv", [["A", "B"]])
    (table_dir / "b.csv").write_text('a,b\n\n1,"2\n"\n\n3,4')
    (table_dir / "c.csv.gz").write_bytes(gzip.compress(b"A,B\n5,6\n"))
    (table_dir / "_SUCCESS").touch()
    df = CsvExtract(spark, str(tmp_path)).read("t")
    assert_same_rows(df.collect(), [("1", "2\n"), ("3", "4"), ("5", "6")])


@parametrize_block_size
def test_preparing_multiple_tables_does_not_mix_records(spark, tmp_path):
    tables = {
        "plain": [("A", "B"), ("1", "2"), ("1", "2"), (None, None), ("3", "4")],
        "empty": [("A", "B", "C")],
        "broken": [("C",), ("x\n\ny",), ("x\n\ny",), ("A,B",)],
        "nested": [("B", "A"), ("x\n1,2\ny", None), ("1", "2"), ("A", "B")],
    }
    for name, rows in tables.items():
        write_csv(tmp_path / f"{name}.csv", rows)
    extract = CsvExtract(spark, str(tmp_path))
    extract.prepare(list(tables))
    for name, (header, *rows) in tables.items():
        assert extract.read(name).columns == [column.lower() for column in header]
        assert_same_rows(extract.read(name).collect(), rows)


@parametrize_block_size
@pytest.mark.parametrize("value", ["one line", "two\nlines"])
@pytest.mark.parametrize(
    "second_file", ["A,B\n1\n", "A,B\n1,2,3\n", "A,B\n1,2,\n", "B,A\n1,2\n"]
)
def test_rejects_mismatched_field_count_or_header(spark, tmp_path, value, second_file):
    write_csv(tmp_path / "t.csv" / "a.csv", [["A", "B"], ["1", value]])
    (tmp_path / "t.csv" / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match="(?i)malformed|number of fields|header"):
        CsvExtract(spark, str(tmp_path)).read("t").collect()


@pytest.mark.parametrize("content", ["", "\n\n", 'A,B\n1,"cut off\n2,3\n'])
def test_rejects_empty_or_truncated_export(spark, tmp_path, content):
    (tmp_path / "t.csv").write_bytes(content.encode())
    with pytest.raises(MalformedCsvError):
        CsvExtract(spark, str(tmp_path)).read("t")


def test_uppercase_headers_load_in_case_sensitive_session(spark, tmp_path):
    write_csv(tmp_path / "t.csv", [["Id"], ["1"]])
    with setting(spark, "spark.sql.caseSensitive", "true"):
        assert CsvExtract(spark, str(tmp_path)).read("t").first().id == "1"


def test_reads_path_with_spaces(spark, tmp_path):
    write_csv(tmp_path / "June export" / "t.csv", [["A"], ["1"]])
    assert CsvExtract(spark, str(tmp_path / "June export")).read("t").collect() == [
        ("1",)
    ]


@parametrize_block_size
@pytest.mark.parametrize("names", ["ab", "ba"])
def test_reads_files_with_different_line_endings(spark, tmp_path, names):
    write_csv(tmp_path / "t.csv" / f"{names[0]}.csv", [("A", "B"), ("1", "p\nq")])
    write_csv(
        tmp_path / "t.csv" / f"{names[1]}.csv", [("A", "B"), ("2", "x\r\ny")], "\r\n"
    )
    df = CsvExtract(spark, str(tmp_path)).read("t")
    assert_same_rows(df.collect(), [("1", "p\nq"), ("2", "x\r\ny")])


@parametrize_block_size
@pytest.mark.parametrize(
    ("content", "counts"),
    [
        # These files have intentionally invalid quoting.
        ('A,B\n1,5" cut\n2,plain\n3,7" cut\n', (3, 0, 2)),
        ('A,B\r\n1,5" cut\r\n2,plain\r\n3,7" cut\r\n', (3, 0, 2)),
        ('A,B\n1,"ab"cd\n', (1, 0, 0)),
        ('\nA,B,C\n5" cut,"x\n\n,,\n""y",7" cut\n\n4,a "b" c,', (2, 1, 2)),
    ],
)
def test_stray_quotes_fail_read_but_not_record_count(spark, tmp_path, content, counts):
    (tmp_path / "t.csv").write_bytes(content.encode())
    with pytest.raises(MalformedCsvError, match="stray quote"):
        CsvExtract(spark, str(tmp_path)).read("t")
    assert count_records(spark, str(tmp_path / "t.csv")).first() == counts


def test_single_line_records_are_not_checkpointed_or_shuffled(
    spark, tmp_path, monkeypatch
):
    checkpoints = []
    monkeypatch.setattr(
        csv_extract, "checkpoint", lambda df: checkpoints.append(df) or df
    )
    rows = [(str(i), 'a "plain", note') for i in range(100)] + [("x", "two\nlines")]
    write_csv(tmp_path / "t.csv", [("A", "B"), *rows])
    assert_same_rows(CsvExtract(spark, str(tmp_path)).read("t").collect(), rows)
    (checkpointed_df,) = checkpoints
    assert {line.value for line in checkpointed_df.collect()} == {
        None,
        "A,B",
        'x,"two',
        'lines"',
    }


def test_record_embedded_in_field_costs_one_scan_regardless_of_split_size(
    spark, tmp_path
):
    rows = [(str(i % 400), "b") for i in range(1000)]
    rows[500] = (None, "first\n7,b\n7,b\n8,b\nlast")
    write_csv(tmp_path / "t.csv", [("A", "B"), *rows])
    with work_done(spark) as metrics:
        df = CsvExtract(spark, str(tmp_path)).read("t")
        with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
            assert_same_rows(df.collect(), rows)
    assert 3 <= metrics["rows_read"] / len(rows) < 3.1


def test_rejects_stray_quote_in_record_embedded_in_field(spark, tmp_path):
    # This file has intentionally invalid quoting.
    (tmp_path / "t.csv").write_text('A,B\n1,"first\n2,"b"\nlast"\n')
    with pytest.raises(MalformedCsvError, match="stray quote"):
        CsvExtract(spark, str(tmp_path)).read("t")


def test_single_line_records_are_not_revalidated(spark, tmp_path, capsys):
    rows = [("a", "c"), ("A", "1,2"), ("x", "two\nlines")]
    write_csv(tmp_path / "t.csv", [("A", "B"), *rows])
    df = CsvExtract(spark, str(tmp_path)).read("t")
    df.explain()
    plan_above_scan, _ = capsys.readouterr().out.split("FileScan text")
    assert "Generate" not in plan_above_scan
    assert_same_rows(df.collect(), rows)


def test_quote_state_matches_reference_state_machine_for_all_short_lines(spark):
    def run_state_machine(line):
        state, has_stray_quote = "start", False
        for character in line:
            if state == "inside":
                state = "closed" if character == '"' else "inside"
            elif character != '"':
                state = "start" if character == "," else "plain"
            elif state == "plain":
                has_stray_quote = True
            else:
                state = "inside"
        return state == "inside", has_stray_quote

    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('",x🙂', repeat=length)
    ]
    df = literal_table(spark, [(line,) for line in lines], "line string")
    actual = df.select("line", record_census._parse_quote_state(df.line)).collect()
    assert dict(actual) == {line: run_state_machine(line) for line in lines}
