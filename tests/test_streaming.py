"""Tests that streaming results are independent of batch boundaries, batch replays and arrival order."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbline.plans.feed_load import FEED_QUARANTINE
from kerbline.plans.request_table import REQUESTS
from kerbline.sources import store as store_module
from kerbline.sources.api_pages import API_QUARANTINE
from kerbline.streaming import ingest, live_counts, monitors
from kerbline.streaming.runner import read_stream
from tests.odd_city import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_datetime,
    collect_sorted_rows,
    make_feed_row,
    run_reference_sql,
)

STREAM_CASES = {
    ingest.upsert_latest: (ingest.CURRENT_REQUESTS, "plans/latest_sightings"),
    live_counts.track_monthly_volume: (
        live_counts.LIVE_MONTHLY_VOLUME,
        "streaming/live_monthly_volume",
    ),
    live_counts.track_heat_windows: (
        live_counts.LIVE_HEAT_WINDOWS,
        "streaming/live_heat_windows",
    ),
    live_counts.track_top_types: (
        live_counts.LIVE_TOP_TYPES,
        "streaming/live_top_types",
    ),
    monitors.track_late_arrivals: (monitors.FEED_DELAYS, "streaming/feed_delays"),
    monitors.track_closures: (monitors.CLOSURE_OUTCOMES, "streaming/closure_outcomes"),
    monitors.profile_csv_files: (
        monitors.DAILY_CSV_PROFILE,
        "streaming/daily_csv_profile",
    ),
}


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_landing_file(landing: Path, source_name: str, rows: list[dict]) -> None:
    path = landing / f"batch-{len(list(landing.iterdir()))}"
    if source_name == "api_pages":
        path.write_text(
            "\n".join(
                json.dumps(row, default=lambda ts: ts.isoformat()) for row in rows
            )
        )
    else:
        pq.write_table(make_arrow_table(source_name, rows), path)


def run_stream_to_completion(job, source_name: str, landing: Path, store) -> None:
    job(read_stream(store.spark, source_name, str(landing)), store).awaitTermination()


def crash_after_commit(job, source_name: str, landing: Path, store) -> None:
    """Fail between the store commit and Spark's checkpoint commit, so the batch is replayed on restart."""
    commit = store.files.create_text

    def commit_and_crash(path: str, text: str) -> None:
        commit(path, text)
        raise ConnectionError("lost after the commit")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost after the commit"
    ):
        patch.setattr(store.files, "create_text", commit_and_crash)
        run_stream_to_completion(job, source_name, landing, store)


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_out_of_order_and_replayed_batches_match_reference(
    store, landing, odd_city, monkeypatch, job
):
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 0)
    source_name = "csv_files" if job is monitors.profile_csv_files else "request_feed"
    table, reference_query = STREAM_CASES[job]
    rows = make_edge_case_tables()[source_name]
    write_landing_file(landing, source_name, rows[0::3])
    run_stream_to_completion(job, source_name, landing, store)
    write_landing_file(landing, source_name, rows[1::3])
    crash_after_commit(job, source_name, landing, store)
    write_landing_file(landing, source_name, rows[2::3])
    run_stream_to_completion(job, source_name, landing, store)

    snapshot = store.snapshot()
    query_id = json.loads(
        store.files.read_text(f"{store.root}/checkpoints/{table}/metadata")
    )["id"]
    assert (snapshot.number, snapshot.tables[table].last_batch) == (3, f"{query_id}/2")
    columns, expected = run_reference_sql(reference_query, odd_city)
    assert_same_rows(collect_sorted_rows(store.read(table), *columns), expected)
    if job is monitors.track_closures:
        assert not store.files.exists(f"{store.root}/checkpoints/{table}/state")
    if job is ingest.upsert_latest:
        null_key_arrival_ids = sorted(
            {(row["arrival_id"],) for row in rows if row["unique_key"] is None}
        )
        assert (
            collect_sorted_rows(store.read(FEED_QUARANTINE), "arrival_id")
            == null_key_arrival_ids
        )


def test_pages_are_ingested_exactly_once_across_a_crash(store, landing, odd_city):
    pages = sorted(
        make_edge_case_tables()["api_pages"], key=lambda page: page["page_id"]
    )
    write_landing_file(landing, "api_pages", pages[:20])
    crash_after_commit(ingest.ingest_pages, "api_pages", landing, store)
    write_landing_file(landing, "api_pages", pages[20:])
    run_stream_to_completion(ingest.ingest_pages, "api_pages", landing, store)

    assert_same_rows(
        collect_sorted_rows(store.read(REQUESTS)),
        run_reference_sql("streaming/first_page_records", odd_city)[1],
    )
    quarantined = collect_sorted_rows(
        store.read(API_QUARANTINE), "page_id", "record_no"
    )
    assert quarantined and len(quarantined) == len(set(quarantined))


def test_request_without_updates_becomes_overdue_as_event_time_advances(store, landing):
    start = parse_datetime("2024-01-01")
    query = monitors.track_closures(
        read_stream(store.spark, "request_feed", str(landing)),
        store,
        "100 milliseconds",
    )
    outcomes = []
    try:
        for arrival_id, (key, days) in enumerate([(7, 0), (None, 29.999), (None, 30)]):
            staging_path = landing / ".landing"
            rows = [make_feed_row(arrival_id, key, observed_at=start + timedelta(days))]
            pq.write_table(make_arrow_table("request_feed", rows), staging_path)
            staging_path.rename(landing / f"batch-{arrival_id}")
            while store.snapshot().number <= arrival_id:
                query.processAllAvailable()
            outcomes += collect_sorted_rows(
                store.read(monitors.CLOSURE_OUTCOMES), "outcome"
            )
    finally:
        query.stop()
    assert outcomes == [("pending",), ("pending",), ("overdue",)]
