"""Tests for backfill exports and the Spark jobs and tasks used to write them."""

import json
import uuid
from datetime import date
from pathlib import Path

import pytest

from kerbline.plans.backfill import _scale_shuffle_partitions, backfill
from kerbline.plans.request_table import REQUESTS
from kerbline.schema import COLUMNS
from kerbline.sources.store import Store
from tests.support import make_input_df, collect_sorted_rows


def page(page_id: int | None, *records: tuple) -> dict:
    """Build a successful API page from (unique_key, created_date) pairs."""
    body = json.dumps(
        [
            {"unique_key": key, "created_date": created_date}
            for key, created_date in records
        ]
    )
    return {"page_id": page_id, "run_id": 1, "http_status": 200, "body": body}


def noon_timestamp(day: int) -> str:
    return f"2024-01-{day:02d}T12:00:00"


def days(start_day: int, end_day: int) -> tuple[date, date]:
    return date(2024, 1, start_day), date(2024, 1, end_day)


def read_exported_keys(export_dir: Path) -> list[str]:
    files = [
        path.read_text().splitlines() for path in sorted(export_dir.glob("part-*"))
    ]
    assert {lines[0] for lines in files} == {",".join(COLUMNS)} and (
        export_dir / "_SUCCESS"
    ).exists()
    return [line.split(",")[0] for lines in files for line in lines[1:]]


def test_spark_job_count_does_not_grow_with_period_count(spark, tmp_path):
    pages_df = make_input_df(
        spark,
        "api_pages",
        [page(day, (str(day), noon_timestamp(day))) for day in range(1, 7)],
    )
    sc = spark.sparkContext

    def count_backfill_jobs(periods: dict) -> int:
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            backfill(
                Store(spark, str(tmp_path / job_group / "store")),
                pages_df,
                str(tmp_path / job_group / "exports"),
                periods,
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert (
        0
        < count_backfill_jobs({f"{day}.csv": days(day, day) for day in range(1, 7)})
        <= count_backfill_jobs({"all.csv": days(1, 6)})
    )


def test_backfill_scales_tasks_with_export_count_and_preserves_record_order(
    spark, store, tmp_path
):
    records = [(str(10_000 - n), noon_timestamp(1 + n % 2)) for n in range(4000)]
    pages_df = make_input_df(
        spark,
        "api_pages",
        [page(n, *records[n : n + 20]) for n in reversed(range(0, 4000, 20))],
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        original_conf = spark.conf.getAll
        backfill(
            store,
            pages_df,
            str(tmp_path / "exports"),
            {"b.csv": days(1, 1), "a.csv": days(2, 2)},
        )
        assert spark.conf.getAll == original_conf
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(tmp_path.glob("exports/*/part-*"))) >= 2 * int(
        original_conf["spark.sql.shuffle.partitions"]
    )
    for offset, name in enumerate(["b.csv", "a.csv"]):
        assert read_exported_keys(tmp_path / "exports" / name) == [
            key for key, _ in records[offset::2]
        ]


@pytest.mark.parametrize("usual, shared", [(8, 24), (100, 200), (200, 200), (300, 900)])
def test_scaling_shuffle_partitions_does_not_cross_bypass_merge_threshold(
    spark, usual, shared
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", usual)
    with _scale_shuffle_partitions(session, 3):
        assert session.conf.get("spark.sql.shuffle.partitions") == str(shared)


def test_overlapping_and_empty_periods_export_only_matching_records(
    spark, store, tmp_path
):
    # These responses, including the malformed ones, are synthetic.
    duplicate_page = page(
        2, ("1", noon_timestamp(1)), (None, noon_timestamp(2)), ("2", noon_timestamp(2))
    )
    excluded_page = page(3, ("7", None), ("8", "soon"), ("9", "2024-01-03T23:59:59.5"))
    failed_pages = [
        {"page_id": 4, "http_status": 200, "body": '[{"uni'},
        {"page_id": 5},
    ]
    pages_df = make_input_df(
        spark,
        "api_pages",
        [
            duplicate_page,
            excluded_page,
            page(None, ("3", noon_timestamp(3))),
            duplicate_page,
            page(6),
            *failed_pages,
        ],
    )
    output_dir = tmp_path / "exports"
    backfill(store, pages_df, str(output_dir), {"none.csv": days(1, 1)})

    periods = {
        "late 50%.csv": days(2, 3),
        "none.csv": days(9, 9),
        "early=1.csv": days(1, 2),
    }
    report_df = backfill(store, pages_df, str(output_dir), periods)
    assert collect_sorted_rows(report_df) == [
        ("early=1.csv", 6, 1),
        ("late 50%.csv", 5, 1),
        ("none.csv", 0, 0),
    ]
    assert {
        path.name: read_exported_keys(path)
        for path in output_dir.iterdir()
        if ".replaced-" not in path.name
    } == {
        "early=1.csv": ["1", "1", "", "", "2", "2"],
        "late 50%.csv": ["3", "", "", "2", "2"],
        "none.csv": [],
    }
    assert [
        read_exported_keys(path) for path in output_dir.glob(".none.csv.replaced-*")
    ] == [["1", "1"]]
    sources = collect_sorted_rows(store.read(REQUESTS), "unique_key", "source_file")
    assert sources == [(1, "none.csv"), (2, "early=1.csv"), (3, "late 50%.csv")]


def test_backfill_handles_no_pages_and_no_periods(spark, store, tmp_path):
    empty_pages_df = make_input_df(spark, "api_pages", [])
    output_dir = tmp_path / "exports"
    report_df = backfill(
        store,
        empty_pages_df,
        str(output_dir),
        {"a.csv": days(1, 1), "2024/b.csv": days(2, 2)},
    )
    assert set(collect_sorted_rows(report_df, "rows_written", "rows_loaded")) == {
        (0, 0)
    }
    assert (
        read_exported_keys(output_dir / "a.csv")
        == read_exported_keys(output_dir / "2024" / "b.csv")
        == []
    )
    assert backfill(store, empty_pages_df, str(output_dir), {}).isEmpty()


def test_backfill_does_not_overwrite_unrelated_files(spark, store, tmp_path):
    notes_path = tmp_path / "exports" / "b.csv" / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep")
    pages_df = make_input_df(spark, "api_pages", [page(1, ("1", noon_timestamp(2)))])
    with pytest.raises(FileExistsError):
        backfill(
            store,
            pages_df,
            str(tmp_path / "exports"),
            {"a.csv": days(1, 1), "b.csv": days(2, 2)},
        )
    assert notes_path.read_text() == "keep"
