"""Tests for load guarantees: idempotency, restart recovery, rollback and quarantine."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from kerbline.analytics.dashboard import monthly_volume
from kerbline.plans.api_load import (
    QUARTER_END,
    QUARTER_START,
    export_range,
    load_pages,
    load_range,
    page_ledger,
)
from kerbline.plans.backfill import backfill
from kerbline.plans.csv_load import ChunkRejectedError, file_ledger, load_csv
from kerbline.plans.feed_load import FEED_QUARANTINE, insert_feed, load_days, merge_feed
from kerbline.plans.publish import (
    MONTHLY_VOLUME,
    dashboard_measures,
    load_and_publish,
    refresh_monthly_volume,
)
from kerbline.plans.request_table import (
    DAY_LEDGER,
    REQUESTS,
    ensure_request_table,
    mirror_files,
    reset_request_table,
    create_scratch_store,
    write_requests,
)
from kerbline.plans.staged_load import STAGED_QUARANTINE, load_staged
from kerbline.quality.csv_profile import CSV_SUSPECTS, write_profile
from kerbline.schema import COLUMNS
from kerbline.sources import store as store_module
from kerbline.sources.api_pages import API_QUARANTINE, run_read_api_pages
from kerbline.sources.csv_files import CSV_QUARANTINE, run_read_csv_files
from kerbline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    parse_datetime,
    make_input_df,
    make_requests_df,
    collect_sorted_rows,
    make_feed_row,
    run_reference_sql,
)


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 0)


@pytest.fixture
def pages(spark):
    # All responses are synthetic, including the malformed and failed ones.
    responses = [
        (
            200,
            '[{"unique_key":"1","created_date":"2024-01-02T00:00:00"},{"created_date":"2024-01-02T00:00:00"}]',
        ),
        (200, '[{"unique_key":"2","created_date":"2024-01-02T00:00:00"},{"uni'),
        (503, "[]"),
        (None, None),
        (
            200,
            '[{"unique_key":1,"created_date":"2024-01-03T00:00:00"},{"created_date":"2020-01-01T00:00:00"}]',
        ),
    ]
    rows = [
        {"page_id": n, "run_id": 1, "http_status": code, "body": body}
        for n, (code, body) in enumerate(responses)
    ]
    return make_input_df(spark, "api_pages", rows)


def write_csv(folder: Path, file_id: int, *lines: str) -> str:
    folder.mkdir(exist_ok=True)
    (folder / f"requests_{file_id}.csv").write_text(
        "\n".join([",".join(COLUMNS), *lines])
    )
    return str(folder)


def test_readers_quarantine_exactly_the_rejected_records(spark, store, odd_city):
    run_read_api_pages(spark, odd_city, store)
    failed_pages = [
        (page[0], page[-2])
        for page in run_reference_sql("sources/checked_pages", odd_city)[1]
        if not page[-1]
    ]
    assert_same_rows(
        collect_sorted_rows(store.read(API_QUARANTINE), "page_id", "body"), failed_pages
    )

    run_read_csv_files(spark, odd_city, store)
    rejected_file_ids = {
        file_id
        for file_id, _, missing, *_ in run_reference_sql(
            "sources/csv_header_check", odd_city
        )[1]
        if missing
    }
    extra_field_records = [
        (file_id, record_no)
        for file_id, _, record_no, _, fields, header in run_reference_sql(
            "sources/split_csv_records", odd_city
        )[1]
        if len(fields) > len(header) and file_id not in rejected_file_ids
    ]
    assert rejected_file_ids and extra_field_records
    expected = [*extra_field_records, *((file_id, 0) for file_id in rejected_file_ids)]
    assert_same_rows(
        collect_sorted_rows(store.read(CSV_QUARANTINE), "file_id", "record_no"),
        expected,
    )


def test_page_reload_does_not_duplicate_requests_or_quarantined_rows(store, pages):
    assert load_range(store, pages, QUARTER_START, QUARTER_END).count() == 1
    assert load_range(store, pages, QUARTER_START, QUARTER_END).count() == 0
    assert collect_sorted_rows(store.read(REQUESTS), "unique_key", "created_date") == [
        (1, parse_datetime("2024-01-02"))
    ]
    assert collect_sorted_rows(
        store.read(API_QUARANTINE), "page_id", "record_no", "fault"
    ) == [
        (0, 2, "no_key"),
        (1, 0, "unreadable_body"),
        (2, 0, "http_503"),
        (3, 0, "timeout"),
    ]


def test_resumed_page_load_matches_uninterrupted_load(spark, odd_city):
    pages_df = read_table(spark, odd_city, "api_pages")
    baseline_store = create_scratch_store(spark, odd_city)
    resumed_store = create_scratch_store(spark, odd_city)
    load_pages(baseline_store, pages_df)
    for num_chunks in (9, 2, 1, 1):
        load_pages(resumed_store, pages_df, num_chunks, stop_after=1)
    assert_same_rows(
        collect_sorted_rows(page_ledger(resumed_store)),
        run_reference_sql("plans/page_ledger", odd_city)[1],
    )
    for table in (REQUESTS, API_QUARANTINE):
        assert_same_rows(
            collect_sorted_rows(resumed_store.read(table)),
            collect_sorted_rows(baseline_store.read(table)),
        )


def test_task_retries_do_not_duplicate_rows(spark, odd_city, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    pages_df = read_table(spark, odd_city, "api_pages").repartition(3, "page_id")
    flaky_df = pages_df.mapInArrow(fail_on_first_attempt, pages_df.schema)
    store = create_scratch_store(spark, odd_city)
    load_range(store, flaky_df, QUARTER_START, QUARTER_END)
    export = export_range(
        flaky_df, QUARTER_START, QUARTER_END, str(tmp_path / "export")
    )

    assert_same_rows(
        collect_sorted_rows(store.read(REQUESTS)),
        run_reference_sql("plans/table_after_api_load", odd_city)[1],
    )
    assert export.rows == len(run_reference_sql("plans/exported_records", odd_city)[1])


def test_rejected_chunk_is_rolled_back_and_loaded_on_restart(store, tmp_path):
    write_csv(tmp_path / "in", 1, "1,,,first", "NA")
    landing_dir = write_csv(tmp_path / "in", 3, "1,,,second", "2", "3" + "," * 12)

    def reject_later_chunks(chunk_number, ledger_df):
        if chunk_number > 1:
            raise ChunkRejectedError(collect_sorted_rows(ledger_df, "inserted"))

    with pytest.raises(ChunkRejectedError, match=r"\(1,\)"):
        load_csv(store, landing_dir, chunks=2, check=reject_later_chunks)
    assert (
        collect_sorted_rows(store.read(REQUESTS), "unique_key")
        == collect_sorted_rows(file_ledger(store), "file_id")
        == [(1,)]
    )
    assert store.read(CSV_QUARANTINE).count() == 1

    write_csv(tmp_path / "in", 0, "4")
    for _ in range(2):
        load_csv(store, landing_dir)
    assert collect_sorted_rows(store.read(REQUESTS), "unique_key", "agency") == [
        (1, "first"),
        (2, None),
        (4, None),
    ]
    assert collect_sorted_rows(store.read(CSV_QUARANTINE), "file_id", "fault") == [
        (1, "no_key"),
        (3, "too_many_fields"),
    ]
    assert collect_sorted_rows(
        file_ledger(store), "file_id", "records", "table_rows"
    ) == [(0, 1, 2), (1, 2, 1), (3, 3, 3)]


def test_files_are_reloaded_after_table_reset_or_redownload(store, tmp_path):
    landing_dir = write_csv(tmp_path / "in", 1, "1")
    load_csv(store, landing_dir)
    reset_request_table(store)
    load_csv(store, landing_dir)
    load_csv(store, write_csv(tmp_path / "in", 1, "2"))
    assert collect_sorted_rows(store.read(REQUESTS), "unique_key") == [(1,), (2,)]


def test_arbitrarily_named_files_load_in_name_order(store, tmp_path):
    (tmp_path / "in").mkdir()
    for name, keys in {
        "q2_2024.csv": "12",
        "q1_2024.csv": "1",
        "q4_2023.csv": "123",
    }.items():
        (tmp_path / "in" / name).write_text(
            "\n".join([",".join(COLUMNS), *(f"{key},,,{name}" for key in keys)])
        )
    load_csv(store, str(tmp_path / "in"))
    loaded_rows = collect_sorted_rows(store.read(REQUESTS), "unique_key", "agency")
    assert loaded_rows == [(1, "q1_2024.csv"), (2, "q2_2024.csv"), (3, "q4_2023.csv")]


def test_backfill_loads_in_lexicographic_order_and_is_idempotent(
    store, pages, tmp_path
):
    periods = {
        "day_9.csv": (date(2024, 1, 2),) * 2,
        "day_10.csv": (date(2024, 1, 3),) * 2,
    }
    reports = [
        collect_sorted_rows(backfill(store, pages, str(tmp_path / "exports"), periods))
        for _ in range(2)
    ]
    assert reports == [
        [("day_10.csv", 1, loaded_count), ("day_9.csv", 2, 0)]
        for loaded_count in (1, 0)
    ]
    assert collect_sorted_rows(store.read(REQUESTS), "created_date", "source_file") == [
        (parse_datetime("2024-01-03"), "day_10.csv")
    ]
    assert (store.read(API_QUARANTINE).count(), store.read(CSV_QUARANTINE).count()) == (
        3,
        1,
    )


def test_table_with_lineage_column_accepts_loads_from_other_sources(
    spark, store, tmp_path
):
    with store.transaction() as transaction:
        ensure_request_table(transaction, {"page_id": "bigint"})
    insert_feed(store, make_input_df(spark, "request_feed", [make_feed_row(1, 1)]))
    load_csv(store, write_csv(tmp_path / "in", 1, "2"))
    load_staged(
        store, make_input_df(spark, "staged_rows", [{"row_no": 1, "unique_key": "3"}])
    )
    merge_feed(store, make_input_df(spark, "request_feed", [make_feed_row(2, 4)]))
    assert collect_sorted_rows(store.read(REQUESTS), "unique_key", "page_id") == [
        (key, None) for key in (1, 2, 3, 4)
    ]


def test_body_with_trailing_text_after_json_array_is_quarantined(spark, store):
    # These malformed responses are synthetic.
    bodies = [
        '[{"unique_key":"1"}],[]] junk',
        '[{"unique_key":"2"}],[{"unique_key":"0"}]]',
        '[{"unique_key":"3"}] ',
    ]
    rows = [
        {"page_id": n, "run_id": 1, "http_status": 200, "body": body}
        for n, body in enumerate(bodies)
    ]
    load_pages(store, make_input_df(spark, "api_pages", rows))
    assert collect_sorted_rows(store.read(REQUESTS), "unique_key") == [(3,)]
    assert collect_sorted_rows(store.read(API_QUARANTINE), "page_id", "fault") == [
        (0, "unreadable_body"),
        (1, "unreadable_body"),
    ]


@pytest.mark.parametrize("side", ["source", "copy"])
@pytest.mark.parametrize(
    "alter",
    [
        lambda df: df.withColumnRenamed("agency", "office"),
        lambda df: df.select(*reversed(df.columns)),
        lambda df: df.withColumn("latitude", df["latitude"].cast("float")),
    ],
    ids=["renamed", "reordered", "retyped"],
)
def test_mirror_rejects_file_schema_mismatch(
    spark, store, tmp_path, monkeypatch, side, alter
):
    requests_df = make_requests_df(spark, [{"agency": "X"}])
    (alter(requests_df) if side == "source" else requests_df).write.parquet(
        str(tmp_path / "source")
    )
    monkeypatch.setattr(
        type(requests_df), "write", property(lambda df: DataFrameWriter(alter(df)))
    )
    with pytest.raises(ValueError, match="found the columns"):
        mirror_files(str(tmp_path / "source"), store)
    assert REQUESTS not in store.snapshot()


def test_profile_keeps_first_twenty_suspect_rows_per_file(store, tmp_path):
    write_csv(tmp_path / "in", 1, "1", *[",,,,,,,,Closed"] * 25)
    report_df = write_profile(
        store, write_csv(tmp_path / "in", 2, ",,,,,,,,,KELDWICK"), ["KELDWICK"]
    )
    assert set(collect_sorted_rows(report_df, "file_id", "suspect_rows")) == {
        (1, 25),
        (2, 1),
    }
    assert collect_sorted_rows(store.read(CSV_SUSPECTS), "file_id", "record_no") == [
        *((1, n) for n in range(2, 22)),
        (2, 1),
    ]


def test_every_staged_row_is_inserted_or_quarantined(spark, store, odd_city):
    staged_df = read_table(spark, odd_city, "staged_rows")
    load_staged(store, staged_df)
    assert (
        store.read(REQUESTS).count() + store.read(STAGED_QUARANTINE).count()
        == staged_df.count()
    )


def test_feed_replay_inserts_no_rows(spark, store):
    feed_df = make_input_df(
        spark,
        "request_feed",
        [
            make_feed_row(2, 7),
            make_feed_row(1, 7),
            make_feed_row(3, None),
            make_feed_row(3, None),
        ],
    )
    assert collect_sorted_rows(
        insert_feed(store, feed_df), "unique_key", "arrival_id"
    ) == [(7, 1)]
    assert insert_feed(store, feed_df).isEmpty()
    assert store.read(REQUESTS).count() == store.read(FEED_QUARANTINE).count() == 1


def test_daily_load_is_idempotent_and_independent_of_batching(spark, odd_city):
    store = create_scratch_store(spark, odd_city)
    feed_df = read_table(spark, odd_city, "request_feed")
    for day_offset in (0, 1, 1, 0, 2, 365):
        load_days(store, feed_df, date(2024, 3, 10) + timedelta(day_offset))
    assert_same_rows(
        collect_sorted_rows(store.read(DAY_LEDGER)),
        run_reference_sql("plans/day_ledger", odd_city)[1],
    )


def test_late_arriving_day_is_loaded_once(spark, store):
    feed_rows = [
        make_feed_row(day, day, landed_at=parse_datetime(f"2024-02-0{day}"))
        for day in (1, 3, 2)
    ]
    for landed_count in (2, 3, 3):
        load_days(
            store,
            make_input_df(spark, "request_feed", feed_rows[:landed_count]),
            date(2024, 2, 3),
        )
    ledger = collect_sorted_rows(
        store.read(DAY_LEDGER), "load_day", "inserted", "table_rows"
    )
    assert ledger == [
        (date(2024, 2, 1), 1, 1),
        (date(2024, 2, 2), 1, 3),
        (date(2024, 2, 3), 1, 2),
    ]


def test_merge_is_idempotent(spark, odd_city):
    store = create_scratch_store(spark, odd_city)
    feed_df = read_table(spark, odd_city, "request_feed")
    expected = run_reference_sql("plans/merged_table", odd_city)[1]
    assert_same_rows(collect_sorted_rows(merge_feed(store, feed_df)), expected)
    assert_same_rows(
        collect_sorted_rows(merge_feed(store, feed_df)),
        [(*row[:-1], "unchanged") for row in expected],
    )


def test_failed_merge_leaves_table_readable(spark, store, monkeypatch):
    def raise_connection_error(path, text):
        raise ConnectionError

    write_requests(store, make_requests_df(spark, [{"status": "Open"}]))
    monkeypatch.setattr(store.files, "create_text", raise_connection_error)
    with pytest.raises(ConnectionError):
        merge_feed(
            store,
            make_input_df(
                spark, "request_feed", [make_feed_row(1, 1, status="Closed")]
            ),
        )
    assert collect_sorted_rows(store.read(REQUESTS), "status") == [("Open",)]


def test_volume_refresh_matches_full_recompute_after_other_loads(spark, store):
    january = {"created_date": parse_datetime("2024-01-05")}
    write_requests(store, make_requests_df(spark, [{**january, "borough": "WRONG"}]))
    correction_df = make_input_df(
        spark, "request_feed", [make_feed_row(1, 1, **january, borough="RIGHT")]
    )

    assert collect_sorted_rows(
        refresh_monthly_volume(store, correction_df), "borough", "delta"
    ) == [("RIGHT", 1), ("WRONG", -1)]
    assert collect_sorted_rows(store.read(MONTHLY_VOLUME)) == [
        (date(2024, 1, 1), "RIGHT", 1)
    ]
    insert_feed(
        store,
        make_input_df(
            spark, "request_feed", [make_feed_row(2, 2, **january, borough="OTHER")]
        ),
    )
    assert refresh_monthly_volume(store, correction_df).isEmpty()
    assert collect_sorted_rows(store.read(MONTHLY_VOLUME)) == collect_sorted_rows(
        monthly_volume(store.read(REQUESTS))
    )


def test_load_and_publish_is_idempotent(store, pages):
    first_run = collect_sorted_rows(
        dashboard_measures(load_and_publish(store, pages, QUARTER_START, QUARTER_END))
    )
    second_run = collect_sorted_rows(
        dashboard_measures(load_and_publish(store, pages, QUARTER_START, QUARTER_END))
    )
    assert first_run == second_run
    assert ("summary_kpis", None, None, "total_requests", 1, None) in second_run
    assert store.read("heat_share").columns == [
        "borough",
        "heat_cnt",
        "total",
        "pct_heat",
    ]
