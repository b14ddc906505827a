"""Tests for request curation. Staged rows deliberately contain shifted and swapped column values."""

import duckdb
import pytest

from kerbline.plans import curation
from kerbline.plans.curation import (
    CURATED,
    CURATION_QUARANTINE,
    curate,
    run_curated_request_table,
)
from kerbline.plans.request_table import REQUESTS, write_requests
from kerbline.quality.repair import run_repair_shifted_rows
from kerbline.schema import COLUMNS
from kerbline.sql_statements import load_statement
from tests.support import (
    assert_same_rows,
    parse_datetime,
    make_input_df,
    make_requests_df,
    collect_sorted_rows,
)
from tests.test_repair import rotate_values, make_raw_row


def test_curate_repairs_rows_fills_boroughs_and_links_incidents(spark, store):
    vertices = [
        {"latitude": y, "longitude": x}
        for y, x in [(31.0, -44.1), (31.0, -44.0), (31.1, -44.0), (31.1, -44.1)]
    ]
    zip_areas_df = make_input_df(
        spark,
        "zip_areas",
        [{"zip": "21301", "borough": "KELDWICK", "boundary": vertices}],
    )
    nearby_request = {
        "created_date": parse_datetime("2024-01-05 08:00"),
        "complaint_type": "Noise",
        "latitude": 31.04,
        "longitude": -44.06,
    }
    stored_df = make_requests_df(
        spark, [{**nearby_request, "borough": ""}, {"borough": "Unspecified"}]
    )
    write_requests(store, stored_df)
    rows = [
        make_raw_row(unique_key="1"),
        make_raw_row(unique_key="7", borough="Closed", status="KELDWICK"),
        rotate_values(make_raw_row(unique_key="7"), 6, 2),
        make_raw_row(unique_key="7", borough="BRAMMOCK"),
        make_raw_row(unique_key="8", borough="", complaint_type="Rats"),
        make_raw_row(unique_key="NA"),
        make_raw_row(unique_key=""),
    ]
    staged_df = make_input_df(
        spark,
        "staged_rows",
        [{"row_no": n, **dict(zip(COLUMNS, row))} for n, row in enumerate(rows)],
    )

    for _ in range(2):
        curated_df = curate(store, staged_df, ["BRAMMOCK", "KELDWICK"], zip_areas_df)
        assert collect_sorted_rows(
            curated_df,
            "unique_key",
            "borough",
            "origin",
            "borough_filled",
            "incident_key",
        ) == [
            (1, "KELDWICK", "stored", True, 1),
            (2, "Unspecified", "stored", False, 2),
            (7, "KELDWICK", "repaired", False, 1),
            (8, "KELDWICK", "intact", True, 8),
        ]
    quarantined_rows = collect_sorted_rows(
        store.read(CURATION_QUARANTINE), "row_no", "unique_key", "reason"
    )
    assert quarantined_rows == [
        (1, "7", "unresolved"),
        (5, "NA", "bad_key"),
        (6, "", "no_key"),
    ]
    assert collect_sorted_rows(store.read(REQUESTS)) == collect_sorted_rows(stored_df)


def test_assigns_boroughs_and_incidents_across_months_and_null_dates(spark, store):
    vertices = [
        {"latitude": y, "longitude": x}
        for y, x in [(31.0, -44.1), (31.0, -44.0), (31.1, -44.0), (31.1, -44.1)]
    ]
    zip_areas_df = make_input_df(
        spark,
        "zip_areas",
        [{"zip": "21301", "borough": "KELDWICK", "boundary": vertices}],
    )
    base_request = {
        "complaint_type": "Noise",
        "borough": "",
        "latitude": 31.04,
        "longitude": -44.06,
    }
    timestamps = [
        parse_datetime("2024-02-01 00:30"),
        parse_datetime("2024-01-31 23:30"),
        parse_datetime("2024-02-01 02:00"),
        None,
    ]
    write_requests(
        store,
        make_requests_df(
            spark,
            [{**base_request, "created_date": timestamp} for timestamp in timestamps],
        ),
    )

    curated_df = curate(
        store, make_input_df(spark, "staged_rows", []), ["KELDWICK"], zip_areas_df
    )
    assert collect_sorted_rows(curated_df, "unique_key", "borough", "incident_key") == [
        (1, "KELDWICK", 1),
        (2, "KELDWICK", 1),
        (3, "KELDWICK", 1),
        (4, "KELDWICK", 4),
    ]
    assert collect_sorted_rows(
        store.snapshot().read(CURATED, last_day=timestamps[1].date()), "unique_key"
    ) == [(2,)]


def test_write_task_count_scales_with_monthly_row_count(spark, store, monkeypatch):
    monkeypatch.setattr(curation, "_REQUESTS_PER_TASK", 100)
    timestamps = [parse_datetime("2024-01-05")] * 2000 + [
        parse_datetime("2024-02-05")
    ] * 10
    write_requests(
        store,
        make_requests_df(
            spark, [{"created_date": timestamp} for timestamp in timestamps]
        ),
    )

    curated_df = curate(
        store,
        make_input_df(spark, "staged_rows", []),
        ["KELDWICK"],
        make_input_df(spark, "zip_areas", []),
    )
    grouped_by_file = curated_df.selectExpr(
        "month(created_date) AS month", "input_file_name() AS file"
    ).groupBy("month", "file")
    file_row_counts = collect_sorted_rows(grouped_by_file.count(), "month", "count")
    assert sum(row_count for _, row_count in file_row_counts) == len(timestamps)
    assert max(row_count for _, row_count in file_row_counts) < 150
    assert sum(month == 2 for month, _ in file_row_counts) <= 2


@pytest.mark.parametrize("data", ["city", "odd_city"])
def test_post_repair_steps_match_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        connection.register(
            "repaired_rows", run_repair_shifted_rows(spark, data_dir).toArrow()
        )
        for table_name in ("service_requests", "zip_areas"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(load_statement("plans/curated_requests"))
        result_df = run_curated_request_table(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())
