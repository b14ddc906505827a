from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbline.operators import keys
from kerbline.plans.request_table import (
    REQUESTS,
    compare_tables,
    lookup,
    mirror,
    reset_request_table,
    write_requests,
)
from kerbline.schema import REQUEST_TYPES
from kerbline.sources import store as store_module
from kerbline.sources.scratch import get_checkpoint_dir, spooled
from kerbline.sources.store import Store
from tests.support import parse_datetime, make_requests_df, collect_sorted_rows


def test_failed_transaction_is_rolled_back(spark, store):
    with store.transaction() as transaction:
        transaction.append("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.replace("numbers", spark.range(5))
        transaction.append("others", spark.range(1))
        transaction.tables["numbers"].bookmark = 1
        assert transaction.read("numbers").count() == 5
        raise ZeroDivisionError

    snapshot = Store(spark, store.root).snapshot()
    assert collect_sorted_rows(snapshot.read("numbers")) == [(0,), (1,)]
    assert "others" not in snapshot and snapshot.tables["numbers"].bookmark is None


def test_snapshot_is_isolated_from_later_commits(spark, store):
    with store.transaction() as transaction:
        transaction.append("numbers", spark.range(2))
    old_snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.replace("numbers", spark.range(7, 8))
    assert collect_sorted_rows(old_snapshot.read("numbers")) == [(0,), (1,)]
    assert collect_sorted_rows(store.read("numbers")) == [(7,)]


def test_concurrent_write_conflict_fails_second_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as outer_transaction:
        outer_transaction.append("numbers", spark.range(1))
        with store.transaction() as inner_transaction:
            inner_transaction.append("numbers", spark.range(5, 6))
    assert collect_sorted_rows(store.read("numbers")) == [(5,)]


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(
        ValueError, match="`id` bigint"
    ), store.transaction() as transaction:
        transaction.append("numbers", spark.range(1))
        transaction.append("numbers", spark.range(1).select(F.lit("one").alias("id")))


@pytest.mark.parametrize(
    "rows", [5, 50_000], ids=["folded into the table", "merged with each other"]
)
def test_change_set_compaction_preserves_upserts(spark, store, monkeypatch, rows):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 100_000)
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 2)
    expected = {}
    for version, ids in enumerate(
        [range(rows), range(-1, 2), range(1, 3), range(2, 4), range(0), range(-2, 0)]
    ):
        with store.transaction() as transaction:
            transaction.ensure(
                "versions", {"id": "bigint", "version": "int"}, key=["id"]
            )
            transaction.upsert(
                "versions",
                spark.range(ids.start, ids.stop).withColumn("version", F.lit(version)),
            )
        expected |= dict.fromkeys(ids, version)
    table = store.snapshot().tables["versions"]
    assert len(table.changes) <= 2
    assert min(table.writes).startswith("00000001") == (rows > 5)
    assert collect_sorted_rows(store.read("versions")) == sorted(expected.items())


def test_compacts_only_small_appends(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    monkeypatch.setattr(store_module, "SMALL_WRITE_BYTES", 50_000)
    for start, end in [(0, 50_000), *((n, n + 1) for n in range(50_000, 50_005))]:
        with store.transaction() as transaction:
            assert (
                transaction.append("numbers", spark.range(start, end)).count()
                == end - start
            )
    writes = store.snapshot().tables["numbers"].writes
    assert len(writes) == 3 and min(writes).startswith("00000001")
    assert collect_sorted_rows(store.read("numbers")) == [(n,) for n in range(50_005)]


def test_spooled_files_are_deleted_on_exit(spark, store):
    with spooled(spark.range(3)) as df:
        files = df.inputFiles()
        assert df.count() == 3 and all(
            get_checkpoint_dir(spark) in file for file in files
        )
    assert not any(map(store.files.exists, files))


def test_checkpoint_dir_defaults_to_temp_dir_only_in_local_mode():
    def make_stub_session(master: str, checkpoint_dirs: list) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    checkpoint_dirs = []
    assert [
        get_checkpoint_dir(make_stub_session("local[8]", checkpoint_dirs))
    ] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", checkpoint_dirs))


def test_reset_leaves_new_or_existing_table_empty_with_schema(spark, store):
    for _ in range(2):
        reset_request_table(store)
        assert store.read(REQUESTS).dtypes == list(REQUEST_TYPES.items())
        assert store.read(REQUESTS).isEmpty()
        write_requests(store, make_requests_df(spark, [{}]))


def test_lookup_applies_optional_filters_and_prunes_by_month(spark, store):
    created_dates = [
        parse_datetime("2022-12-31 23:59:59"),
        parse_datetime("2023-01-15"),
        parse_datetime("2023-02-01"),
        None,
    ]
    write_requests(
        store,
        make_requests_df(
            spark, [{"created_date": ts, "agency": "HSGB"} for ts in created_dates]
        ),
    )

    def lookup_keys(**filters) -> list[int]:
        return [
            key
            for (key,) in collect_sorted_rows(lookup(store, **filters), "unique_key")
        ]

    assert lookup_keys() == lookup_keys(agency="HSGB") == [1, 2, 3, 4]
    assert lookup_keys(agency="hsgb") == lookup_keys(borough="") == []
    assert lookup_keys(created_from=date(2023, 1, 15)) == [2, 3]
    assert lookup_keys(created_before=date(2023, 2, 1)) == [1, 2]
    assert (
        store.snapshot().read(REQUESTS, date(2023, 1, 20), date(2023, 1, 31)).count()
        == 1
    )


def test_mirror_overwrites_previous_copy(spark, store):
    mirror(make_requests_df(spark, [{}, {}, {}]), store)
    report_df = mirror(make_requests_df(spark, [{"descriptor": "é😀"}]), store)
    assert collect_sorted_rows(report_df) == [(None, 1, 1, 0, 1, 1, 0, 2)]


def test_compare_tables_detects_missing_extra_and_changed_rows(spark):
    source_df = make_requests_df(
        spark, [{"latitude": float("nan")}, {"agency": None}, {}]
    )
    mirror_df = make_requests_df(
        spark,
        [
            {"latitude": float("nan")},
            {"agency": ""},
            {"unique_key": 9},
            {"unique_key": 10},
        ],
    )
    assert collect_sorted_rows(
        compare_tables(source_df, mirror_df),
        "source_rows",
        "mirror_rows",
        "differing_rows",
    ) == [(3, 4, 4)]
    with pytest.raises(ValueError, match="columns"):
        compare_tables(source_df, mirror_df.select(*reversed(mirror_df.columns)))


def test_cached_row_count_avoids_full_table_scan(spark, store, monkeypatch):
    with store.transaction() as transaction:
        transaction.ensure("numbers", {"id": "bigint"}, key=["id"])
        transaction.append("numbers", spark.range(10))
        transaction.upsert("numbers", spark.range(8, 12))
        assert transaction.row_count("numbers") == 12
    with monkeypatch.context() as patch, store.transaction() as transaction:
        patch.setattr(transaction, "read", None)
        transaction.append("numbers", spark.range(20, 23))
        assert (
            transaction.row_count("numbers") == transaction.row_count("numbers") == 15
        )
    with store.transaction() as transaction:
        transaction.replace("numbers", spark.range(2))
        assert transaction.row_count("numbers") == 2
