import json

import pytest

from kerbline.catalog import discover_jobs, discover_request_analyses
from kerbline.cli import main
from kerbline.sources.replay import land_pages
from kerbline.sources.store import Store
from tests.jobs import JOBS_WITHOUT_REFERENCE_SQL, JOBS_WITH_REFERENCE_SQL
from tests.support import (
    assert_same_rows,
    make_requests_df,
    collect_sorted_rows,
    run_reference_sql,
)

QUARTER_ARGS = ["--start-date", "2024-01-01", "--end-date", "2024-03-31"]


@pytest.fixture
def kerbline(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_all_catalog_jobs_are_tested():
    assert set(discover_jobs().values()) == {
        *JOBS_WITH_REFERENCE_SQL,
        *JOBS_WITHOUT_REFERENCE_SQL,
    }
    assert all(job.__doc__ for job in discover_jobs().values())
    assert (
        "heat_share" in discover_request_analyses()
        and "zip_rate_map" not in discover_request_analyses()
    )


def test_end_to_end_pipeline_with_direct_and_csv_loads(
    spark, kerbline, odd_city, tmp_path
):
    pages_dir = land_pages(spark, odd_city)
    direct_store_dir = tmp_path / "direct"
    csv_store_dir = tmp_path / "through_csv"
    _, expected_requests = run_reference_sql("plans/first_records_of_quarter", odd_city)

    kerbline("reset-table", direct_store_dir)
    assert (
        kerbline("load-range", direct_store_dir, pages_dir, *QUARTER_ARGS)
        == f"{len(expected_requests)} new requests\n"
    )
    kerbline("--save", tmp_path / "saved", "refresh-dashboard", direct_store_dir)
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert_same_rows(
        collect_sorted_rows(saved_df),
        run_reference_sql("plans/dashboard_of_quarter", odd_city)[1],
    )
    assert kerbline("show", direct_store_dir, "summary_kpis") == kerbline(
        "analyse", direct_store_dir, "summary_kpis"
    )

    export_dir = kerbline(
        "export-csv", pages_dir, tmp_path / "export", *QUARTER_ARGS
    ).split()[-1]
    assert "incident_zip" in kerbline(
        "profile-csv", csv_store_dir, export_dir, "--boroughs", "KELDWICK"
    )
    assert "2024-" in kerbline("inspect-csv", export_dir, 1, 2)
    assert "loaded" in kerbline("load-csv", csv_store_dir, export_dir)
    loaded_df = Store(spark, str(csv_store_dir)).read("service_requests")
    assert collect_sorted_rows(loaded_df, "unique_key") == sorted(
        request[:1] for request in expected_requests
    )


def test_table_load_and_maintenance_commands(spark, kerbline, odd_city, tmp_path):
    store_dir = tmp_path / "store"
    feed_path = f"{odd_city}/request_feed.parquet"
    kerbline("import-table", store_dir, f"{odd_city}/service_requests.parquet")
    assert "already_stored" in kerbline(
        "load-staged", store_dir, f"{odd_city}/staged_rows.parquet"
    )
    assert "2024-03-10" in kerbline(
        "load-days", store_dir, feed_path, "--through", "2024-03-10"
    )
    assert "BRAMMOCK" in kerbline("merge-feed", store_dir, feed_path)
    rows_before_compaction = collect_sorted_rows(
        Store(spark, str(store_dir)).read("service_requests")
    )

    kerbline("compact", store_dir, "service_requests")
    status_lines = kerbline("status", store_dir).splitlines()
    assert any(
        line.startswith("service_requests:") and line.endswith(" in 1 parts")
        for line in status_lines
    )
    assert (
        sum(
            line.startswith("unused:") and "/service_requests/" in line
            for line in status_lines
        )
        == 4
    )
    kerbline("mirror", store_dir, tmp_path / "mirror")
    assert_same_rows(
        collect_sorted_rows(
            Store(spark, str(tmp_path / "mirror")).read("service_requests")
        ),
        rows_before_compaction,
    )
    lookup_output = kerbline(
        "lookup", store_dir, "--borough", "TULLEN ISLE", "--created-from", "2024-01-01"
    )
    assert "TULLEN ISLE" in lookup_output and "BRAMMOCK" not in lookup_output


def test_streaming_and_batch_loads_store_same_requests(
    spark, kerbline, odd_city, tmp_path
):
    pages_dir = land_pages(spark, odd_city)
    kerbline("stream", tmp_path / "streamed", "ingest-pages", pages_dir)
    assert "failed" in kerbline("load-pages", tmp_path / "loaded", pages_dir)
    streamed_df, batch_df = (
        Store(spark, str(tmp_path / name)).read("service_requests")
        for name in ("streamed", "loaded")
    )
    assert (
        collect_sorted_rows(streamed_df.drop("page_id"))
        == collect_sorted_rows(batch_df)
        != []
    )


def test_saved_responses_load_in_numeric_order(spark, kerbline, tmp_path):
    (tmp_path / "pages").mkdir()
    for page_number in (9, 10):
        record = {
            "unique_key": "1",
            "created_date": "2024-01-02T00:00:00.000",
            "descriptor": f"page {page_number}",
        }
        (tmp_path / "pages" / f"page_{page_number}.json").write_text(
            json.dumps([record], indent=1)
        )
    kerbline(
        "load-range", tmp_path / "store", tmp_path / "pages", "--bare", *QUARTER_ARGS
    )
    assert collect_sorted_rows(
        Store(spark, str(tmp_path / "store")).read("service_requests"), "descriptor"
    ) == [("page 9",)]


def test_loads_new_download_with_reused_file_names(spark, kerbline, tmp_path):
    (tmp_path / "pages").mkdir()
    for key in "12":
        (tmp_path / "pages" / "page_00001.json").write_text(
            json.dumps([{"unique_key": key}])
        )
        kerbline("load-pages", tmp_path / "store", tmp_path / "pages", "--bare")
    assert (
        kerbline("load-pages", tmp_path / "store", tmp_path / "pages", "--bare").count(
            "loaded"
        )
        == 2
    )
    assert collect_sorted_rows(
        Store(spark, str(tmp_path / "store")).read("service_requests"), "unique_key"
    ) == [(1,), (2,)]


def test_run_prints_job_result_and_show_exits_on_missing_table(
    kerbline, odd_city, tmp_path
):
    assert "total_requests" in kerbline("run", "summary_kpis", odd_city)
    with pytest.raises(SystemExit, match="has no table 'heat_share'"):
        kerbline("show", tmp_path, "heat_share")


def test_import_rejects_duplicate_keys(spark, kerbline, tmp_path):
    make_requests_df(spark, [{"unique_key": 7}] * 2).write.parquet(
        str(tmp_path / "rows")
    )
    with pytest.raises(ValueError, match="2 rows have the key 7"):
        kerbline("import-table", tmp_path / "store", tmp_path / "rows")
