"""Tests that rows with deliberately shifted columns are restored to their original values."""

from kerbline.quality.repair import repair_shifted_rows, run_repair_shifted_rows
from kerbline.quality.staged import shifted_rows
from kerbline.schema import COLUMNS
from kerbline.sources.tables import read_borough_names, read_table
from tests.support import make_input_df, collect_sorted_rows

VALID_ROW = [
    "7",
    "2024-01-05T08:30:00.000",
    "2024-01-06T08:30:00.000",
    "CWRD",
    "Noise",
    "Bass",
    "Venue",
]
VALID_ROW += ["KELDWICK", "21301", "Closed", "31.04", "-44.06"]


def make_raw_row(**overrides) -> list:
    return [overrides.get(name, value) for name, value in zip(COLUMNS, VALID_ROW)]


def rotate_values(row: list, start: int, offset: int) -> list:
    tail = row[start:]
    return row[:start] + tail[-offset:] + tail[:-offset]


def test_repairs_shifted_rows_and_leaves_others_unchanged(spark, city):
    sparse_row = make_raw_row(
        closed_date="", location_type="", latitude="", longitude=""
    )
    intact_rows = [
        VALID_ROW,
        list(COLUMNS),
        VALID_ROW[:4] + [None] * 8,
        make_raw_row(status="NA", descriptor="Closed"),
        make_raw_row(latitude="-44.06", longitude="31.04"),
    ]
    swapped_row = make_raw_row(borough="Closed", status="KELDWICK")
    cases = [(row, row, "intact") for row in intact_rows] + [
        (swapped_row, swapped_row, "unresolved")
    ]
    for row in (
        VALID_ROW,
        VALID_ROW,
        sparse_row,
        make_raw_row(status="\t"),
        make_raw_row(borough="Unspecified", incident_zip=""),
    ):
        cases += [
            (rotate_values(row, *shift), row, "repaired")
            for shift in ((6, 1), (6, 2), (2, -1), (1, 4))
        ]
    cases += [
        (
            rotate_values(rotate_values(VALID_ROW, 6, offset), 2, -1),
            VALID_ROW,
            "repaired",
        )
        for offset in (1, 2)
    ]

    staged_df = make_input_df(
        spark,
        "staged_rows",
        [{"row_no": n, **dict(zip(COLUMNS, case[0]))} for n, case in enumerate(cases)],
    )
    result_df = repair_shifted_rows(
        staged_df, read_borough_names(spark, city), read_table(spark, city, "zip_areas")
    )
    assert collect_sorted_rows(result_df) == [
        (n, *row, repair_status) for n, (_, row, repair_status) in enumerate(cases)
    ]


def test_repair_preserves_values_and_leaves_no_shifted_rows(spark, city):
    staged_df = read_table(spark, city, "staged_rows")
    repaired_df = run_repair_shifted_rows(spark, city)
    boroughs = read_borough_names(spark, city)
    select_exprs = ["row_no", f"sort_array(array({', '.join(COLUMNS)})) AS values"]
    assert collect_sorted_rows(
        repaired_df.selectExpr(*select_exprs)
    ) == collect_sorted_rows(staged_df.selectExpr(*select_exprs))
    assert not shifted_rows(staged_df, boroughs).isEmpty()
    assert shifted_rows(repaired_df, boroughs).isEmpty()


def test_resolved_rows_have_no_timestamp_in_longitude(spark, data_root):
    repaired_df = run_repair_shifted_rows(spark, str(data_root / "sf0.1"))
    assert repaired_df.filter(
        "repair != 'unresolved' AND longitude LIKE '202_-__-__T%'"
    ).isEmpty()
