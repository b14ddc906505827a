"""Backfill whole periods through CSV exports, which are retained for other tools."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.parsing import parse_time
from kerbline.functions.times import within_days
from kerbline.plans.csv_load import SOURCE_FILE_SQL, load_csv
from kerbline.plans.request_table import (
    FILE_LEDGER,
    REQUESTS,
    ensure_request_table,
    create_scratch_store,
)
from kerbline.sources.api_pages import parse_page_entries, quarantine_entries
from kerbline.sources.csv_export import EXPORT_NO, write_export
from kerbline.sources.scratch import create_scratch_dir, spooled
from kerbline.sources.store import Store
from kerbline.sources.tables import read_archive

QUARTERS = {
    "q4_2023.csv": (date(2023, 10, 1), date(2023, 12, 31)),
    "q1_2024.csv": (date(2024, 1, 1), date(2024, 3, 31)),
    "q2_2024.csv": (date(2024, 4, 1), date(2024, 6, 30)),
}

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

Periods = Mapping[str, tuple[date, date]]


def backfill(
    store: Store, pages: DataFrame, folder: str, periods: Periods
) -> DataFrame:
    """Export each named date range to ``folder``, overwriting any export of the same name, then load the folder.

    Existing keys are not updated. For each new key, the first record by export name, page and position is inserted,
    with the export name as ``source_file``. Failed pages and records without a key are quarantined.
    Returns ``rows_written`` and ``rows_loaded`` for each ``source_file``; a rerun loads no rows.
    """
    with spooled(parse_page_entries(pages)) as entries:
        with store.transaction() as transaction:
            ensure_request_table(transaction, {"source_file": "string"})
            quarantine_entries(transaction, entries)
        rows_written = _export_periods(entries, folder, periods)
    commit_before_load = store.snapshot().number
    load_csv(store, folder, by_name=True)
    loaded_files = store.read(FILE_LEDGER).filter(
        F.col("commit_no") > commit_before_load
    )
    export_counts = store.spark.createDataFrame(
        list(rows_written.items()), "source_file string, rows_written bigint"
    )
    load_counts = loaded_files.groupBy(F.expr(SOURCE_FILE_SQL)).agg(
        F.sum("inserted").alias("rows_loaded")
    )
    return export_counts.join(load_counts, "source_file", "full").fillna(0)


def _export_periods(
    entries: DataFrame, folder: str, periods: Periods
) -> dict[str, int]:
    """Export all periods with a single sort and write. A record is exported to every period that contains it."""
    if not periods:
        return {}
    in_periods = F.array(
        *(within_days(F.col("created"), *date_range) for date_range in periods.values())
    )
    records = (
        entries.withColumn("created", parse_time("created_date"))
        .select("*", F.posexplode(in_periods).alias(EXPORT_NO, "in_period"))
        .filter("in_period")
        .orderBy(EXPORT_NO, "page_id", "record_no")
    )
    with _scale_shuffle_partitions(entries.sparkSession, len(periods)):
        return write_export(records, folder, list(periods)).rows_by_name


@contextmanager
def _scale_shuffle_partitions(spark: SparkSession, exports: int) -> Iterator[None]:
    """Temporarily scale shuffle partitions by the number of exports to keep the shared sort's tasks small.

    Unlike an explicit count passed to ``repartitionByRange``, this setting lets Spark coalesce small partitions.
    """
    original_conf = spark.conf.getAll
    base_partitions = {
        name: int(value)
        for name in _PARTITION_SETTINGS
        if (value := spark.conf.get(name))
    }
    # Above this threshold, tasks buffer shuffle output in memory, so cap the count unless it already exceeds it.
    threshold = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    for name, partitions in base_partitions.items():
        spark.conf.set(
            name,
            (
                exports * partitions
                if partitions > threshold
                else min(exports * partitions, threshold)
            ),
        )
    try:
        yield
    finally:
        for name in base_partitions:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


def run_csv_quarter_backfill(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    periods: Periods = QUARTERS,
) -> DataFrame:
    """Backfill archived pages via CSV (three quarters by default) and return the request table with ``source_file``."""
    store = create_scratch_store(spark, data_dir)
    pages = read_archive(spark, data_dir, "api_pages")
    if not folder:
        # Exercise overwriting: seed one path with a stale export covering too wide a range, none of which may be loaded.
        folder = create_scratch_dir(spark, "exports")
        _export_periods(
            parse_page_entries(pages),
            folder,
            {"q1_2024.csv": (date(2023, 10, 1), date(2024, 6, 30))},
        )
    backfill(store, pages, folder, periods)
    return store.read(REQUESTS)
