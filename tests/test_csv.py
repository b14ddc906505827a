"""Tests for reading and writing CSV. All edge-case and malformed inputs are synthetic."""

import csv
import gzip
import io
import random

import pytest

from kerbline.quality.csv_profile import slice_records
from kerbline.schema import COLUMNS
from kerbline.sources import csv_text
from kerbline.sources.csv_export import read_export, write_export
from kerbline.sources.csv_files import LandedCsv, get_valid_records
from tests.support import make_input_df, collect_sorted_rows

EDGE_CASE_FIELDS = ["", "NA", "007", " x ", ",", '"', '""', "\\", '\\"']
EDGE_CASE_FIELDS += ["\n", "\n\n", "a\r\nb", "a\rb", '",\n"', "é😀", "#", "\t"]


def make_edge_case_csv(seed: int, num_records: int) -> str:
    rng = random.Random(seed)
    buffer = io.StringIO()
    for _ in range(num_records):
        fields = [
            "".join(rng.choices(EDGE_CASE_FIELDS, k=rng.randrange(4)))
            for _ in range(rng.randrange(5))
        ]
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(fields)
        if rng.random() < 0.1:
            buffer.write('a 5" pipe,"and a\nbreak"\n')
    return buffer.getvalue() + "no,line,end"


@pytest.fixture
def tiny_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    "max_whole_file_bytes", [10**6, 1000], ids=["whole files", "split files"]
)
def test_records_match_stdlib_csv_reader(
    spark, tmp_path, tiny_splits, max_whole_file_bytes
):
    field_spanning_splits = 'h\n"' + "line\n" * 400 + '"\nlast\n'
    contents = {
        1: make_edge_case_csv(1, 400),
        2: make_edge_case_csv(2, 10),
        3: field_spanning_splits,
        4: make_edge_case_csv(4, 30),
    }
    (tmp_path / "part_1.csv").write_bytes(contents[1].encode("utf-8-sig"))
    (tmp_path / "part_2.csv").write_bytes(contents[2].encode())
    (tmp_path / "part_3 with spaces, 100% + more.csv").write_bytes(contents[3].encode())
    (tmp_path / "part_4.csv.gz").write_bytes(gzip.compress(contents[4].encode()))
    expected = []
    for file_id, content in contents.items():
        records = [
            fields for fields in csv.reader(io.StringIO(content, newline="")) if fields
        ]
        expected += [
            (file_id, record_no, fields, records[0])
            for record_no, fields in enumerate(records)
        ]

    records = LandedCsv(spark, str(tmp_path), max_whole_file_bytes).records()
    assert (
        collect_sorted_rows(records, "file_id", "record_no", "fields", "header")
        == expected
    )


def test_long_fields_do_not_cause_stack_overflow(spark, tmp_path):
    (tmp_path / "long.csv").write_text('h\n"' + 'x""' * 300_000 + '"' + ",y" * 50_000)
    records_df = (
        LandedCsv(spark, str(tmp_path / "long.csv")).records().filter("record_no = 1")
    )
    assert tuple(
        records_df.selectExpr("length(fields[0])", "size(fields)").first()
    ) == (600_000, 50_001)


def test_malformed_quotes_parse_identically_in_whole_split_and_gzipped_files(
    spark, tmp_path, tiny_splits, monkeypatch
):
    monkeypatch.setattr(csv_text, "LINES_PER_CHUNK", 64)
    valid_lines = [f"{n},text" for n in range(200)]
    unclosed_quote_csv = "\n".join(
        [
            "key,value",
            '0,"unclosed',
            *valid_lines,
            '1,"quoted"',
            '2,"unclosed at the end',
            *valid_lines[:50],
        ]
    )
    fuzzed_csv = "".join(
        random.Random(0).choices(
            ['"', '""', ",", "\n", "\r\n", "ab"], [1, 1, 3, 2, 1, 5], k=1500
        )
    )
    for case_name, content in {
        "stray": unclosed_quote_csv,
        "soup": fuzzed_csv,
        "blank": "\n" * 700,
    }.items():
        (tmp_path / f"{case_name}.csv").write_bytes(content.encode())
        (tmp_path / f"{case_name}.csv.gz").write_bytes(gzip.compress(content.encode()))
    columns = "file_name", "record_no", "text", "fields"
    whole_file_rows, split_file_rows = (
        collect_sorted_rows(
            LandedCsv(spark, str(tmp_path), max_bytes).records(), *columns
        )
        for max_bytes in (10**6, 0)
    )

    assert split_file_rows == whole_file_rows
    gzipped_rows = [
        (name.removesuffix(".gz"), *record)
        for name, *record in whole_file_rows
        if name.endswith(".gz")
    ]
    assert gzipped_rows == [row for row in whole_file_rows if row[0].endswith(".csv")]
    assert [
        text for name, _, text, _ in whole_file_rows if name == "stray.csv"
    ] == unclosed_quote_csv.split("\n")


@pytest.mark.parametrize("name", ["long.csv", "long.csv.gz"])
def test_quoted_field_is_limited_to_max_field_lines(spark, tmp_path, name):
    max_lines = csv_text.MAX_FIELD_LINES
    content = (
        'h\n"' + "x\n" * (max_lines - 1) + '"\n"' + "y\n" * max_lines + 'z"\n'
    ).encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    records_df = LandedCsv(spark, str(tmp_path)).records()
    assert tuple(
        records_df.selectExpr("max(record_no)", "max(length(text))").first()
    ) == (max_lines + 2, 2 * max_lines)


@pytest.mark.parametrize(
    "ids",
    [
        {"a_9.csv": 9, "a_10.csv": 10, "a_-1.csv.gz": -1},
        {"q2_2024.csv": 2, "q1_2024.csv": 1, "q4_2023.csv": 3},
        {"a_1.csv": 2, "a_01.csv": 1},
        {"a/z.csv": 1, "a.csv": 2, "b.csv": 3},
    ],
    ids=["numbered series", "other names", "clashing numbers", "folders"],
)
def test_lists_files_in_load_order_without_calling_input_files(
    spark, tmp_path, monkeypatch, ids
):
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    for size, name in enumerate(ids):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("h" * size)
    files_df = LandedCsv(spark, f"{tmp_path}/*").files
    expected = sorted(
        (file_id, name, size) for size, (name, file_id) in enumerate(ids.items())
    )
    assert (
        collect_sorted_rows(files_df, "file_id", "file_name", "file_size") == expected
    )


def test_slice_records_returns_malformed_records_unchanged(spark, tmp_path):
    (tmp_path / "part_1.csv").write_text('a,b\n1,2\n\n3,"4\n5",6\n7\n8,9\n')
    records_df = LandedCsv(spark, str(tmp_path)).records()
    assert collect_sorted_rows(slice_records(records_df, 2, 2)) == [
        (1, 2, 3, 2, '3,"4\n5",6'),
        (1, 3, 1, 2, "7"),
    ]


def test_export_round_trips_and_replaces_previous_export(spark, tmp_path):
    output_dir = str(tmp_path / "new" / "export")
    write_export(
        make_input_df(spark, "staged_rows", [{"unique_key": "superseded"}]), output_dir
    )
    values = [*EDGE_CASE_FIELDS, None, "x" * 100_000]
    export = write_export(
        make_input_df(
            spark, "staged_rows", [dict.fromkeys(COLUMNS, value) for value in values]
        ),
        output_dir,
    )

    expected = sorted((value or "",) * 12 for value in values)
    assert export.rows == len(values)
    assert collect_sorted_rows(read_export(spark, output_dir)) == expected
    spark_csv_df = spark.read.csv(
        str(tmp_path / "new"), header=True, recursiveFileLookup=True
    )
    assert (
        spark_csv_df.filter("unique_key = 'NA'").count() == 1
        and spark_csv_df.filter("unique_key = 'superseded'").isEmpty()
    )
    assert (
        collect_sorted_rows(
            get_valid_records(LandedCsv(spark, export.folder).records()), *COLUMNS
        )
        == expected
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_export(make_input_df(spark, "staged_rows", []), str(tmp_path))
