"""Publish the dashboard datasets as small tables that any front end can read."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.analytics import dashboard
from kerbline.analytics.response_times import median_response_days
from kerbline.operators.incremental import apply_count_deltas, compute_count_deltas
from kerbline.plans.api_load import QUARTER_END, QUARTER_START, load_range
from kerbline.plans.feed_load import merge_latest
from kerbline.plans.request_table import (
    REQUESTS,
    ensure_request_table,
    create_scratch_store,
)
from kerbline.sources.api_pages import read_landed_pages
from kerbline.sources.replay import land_pages
from kerbline.sources.scratch import checkpoint_rows
from kerbline.sources.store import Snapshot, Store, Transaction
from kerbline.sources.tables import read_table

MONTHLY_VOLUME = "monthly_volume"
MEDIAN_RESPONSE = "median_response_days"
COUNT_PANELS = {
    "summary_kpis": dashboard.summary_kpis,
    MONTHLY_VOLUME: dashboard.monthly_volume,
    "top_complaint_types": dashboard.top_complaint_types,
    "heat_share": dashboard.heat_share,
    "overrepresented_types": dashboard.overrepresented_types,
}
PANELS = (*COUNT_PANELS, MEDIAN_RESPONSE)

_ITEM_COLUMNS = ("month", "complaint_type", "agency")


def refresh_dashboard(store: Store) -> Snapshot:
    """Atomically overwrite all six datasets from one request table snapshot, and return the committed snapshot.

    The five count-based datasets share a single scan.
    """
    with store.transaction() as transaction:
        requests = transaction.read(REQUESTS)
        rollup = checkpoint_rows(dashboard.rollup(requests))
        datasets = {
            name: build_panel(rollup) for name, build_panel in COUNT_PANELS.items()
        }
        transaction.replace_all(
            {**datasets, MEDIAN_RESPONSE: median_response_days(requests)}
        )
    return transaction


def dashboard_measures(snapshot: Snapshot) -> DataFrame:
    """Unpivot the six published datasets to long format: one row per dataset row and measure."""
    return reduce(
        DataFrame.union,
        (_unpivot_measures(name, snapshot.read(name)) for name in PANELS),
    )


def _unpivot_measures(panel: str, dataset: DataFrame) -> DataFrame:
    def build_measure_expr(name: str, data_type: str) -> str:
        amount, day = ("NULL", name) if data_type == "timestamp_ntz" else (name, "NULL")
        return f"struct('{name}' AS metric, cast({amount} AS decimal(20,2)) AS amount, cast({day} AS date) AS day)"

    measure_exprs = [
        build_measure_expr(*column)
        for column in dataset.dtypes
        if column[0] not in ("borough", *_ITEM_COLUMNS)
    ]
    borough_expr = "borough" if "borough" in dataset.columns else "NULL"
    item_expr = next(
        (name for name in _ITEM_COLUMNS if name in dataset.columns), "NULL"
    )
    return dataset.selectExpr(
        f"'{panel}' AS panel",
        f"cast({borough_expr} AS string) AS borough",
        f"cast({item_expr} AS string) AS item",
        f"inline(array({', '.join(measure_exprs)}))",
    )


def load_and_publish(
    store: Store, pages: DataFrame, start_date: date, end_date: date
) -> Snapshot:
    """Load a date range into the request table, creating it if needed, and refresh the dashboard."""
    load_range(store, pages, start_date, end_date)
    return refresh_dashboard(store)


def refresh_monthly_volume(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the request table, incrementally update the monthly volume, and return changed counts.

    Only changed requests are counted: +1 for their new month and borough, and -1 for the previous ones.
    Both tables are committed together, so reapplying the same feed is idempotent.
    """
    group_columns = ["month", "borough"]
    with store.transaction() as transaction:
        _publish_monthly_volume_if_stale(transaction)
    with store.transaction() as transaction:
        old_volume = transaction.read(MONTHLY_VOLUME)
        deltas = compute_count_deltas(
            merge_latest(transaction, feed), ["created_date", "borough"]
        )
        transaction.replace(
            MONTHLY_VOLUME,
            apply_count_deltas(
                old_volume, dashboard.monthly_counts(deltas), group_columns
            ),
        )
    new_volume = transaction.read(MONTHLY_VOLUME)
    return (
        old_volume.withColumnRenamed("complaint_count", "old_count")
        .join(
            new_volume.withColumnRenamed("complaint_count", "new_count"),
            group_columns,
            "full",
        )
        .fillna(0)
        .withColumn("delta", F.expr("new_count - old_count"))
        .filter("delta != 0")
    )


def _publish_monthly_volume_if_stale(transaction: Transaction) -> None:
    """Fully recompute the monthly volume if it is missing, or if another job has since changed the requests."""
    ensure_request_table(transaction)
    published = transaction.tables.get(MONTHLY_VOLUME)
    if published is None or published.revision < transaction.tables[REQUESTS].revision:
        transaction.replace(
            MONTHLY_VOLUME, dashboard.monthly_counts(transaction.read(REQUESTS))
        )


def run_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard for the requests in ``data_dir``, and return the published measures."""
    return dashboard_measures(refresh_dashboard(create_scratch_store(spark, data_dir)))


def run_api_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    start_date: date = QUARTER_START,
    end_date: date = QUARTER_END,
    output: str | None = None,
) -> DataFrame:
    """Build a store at ``output`` from the archived pages alone, and return its dashboard measures."""
    store = Store(spark, output) if output else Store.temporary(spark)
    pages = read_landed_pages(spark, land_pages(spark, data_dir))
    return dashboard_measures(load_and_publish(store, pages, start_date, end_date))


def run_monthly_volume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed, and return the monthly volume counts that changed."""
    return refresh_monthly_volume(
        create_scratch_store(spark, data_dir),
        read_table(spark, data_dir, "request_feed"),
    )
