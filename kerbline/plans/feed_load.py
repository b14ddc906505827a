"""Load the feed of typed request observations, which may be redelivered, arrive late or lack a key."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.times import day_of
from kerbline.operators.keys import BatchKeyFilter, last_per_key
from kerbline.plans.request_table import (
    DAY_LEDGER,
    REQUESTS,
    ensure_request_table,
    insert_new,
    with_null_lineage_columns,
    create_scratch_store,
)
from kerbline.schema import COLUMNS, KEY, VALUE_COLUMNS
from kerbline.sources.store import Store, Transaction
from kerbline.sources.tables import read_table

FEED_QUARANTINE = "feed_quarantine"

# Event time determines the latest state of a request; arrival order only breaks ties.
RECENCY_COLUMNS = ("observed_at", "arrival_id")


def quarantine_keyless(transaction: Transaction, feed: DataFrame) -> None:
    """Quarantine observations with a null key, deduplicating redeliveries."""
    transaction.append_new(
        FEED_QUARANTINE, feed.filter(f"{KEY} IS NULL").distinct(), ["arrival_id"]
    )


def insert_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Insert each new key's first arrival, and return the inserted rows with their ``arrival_id``."""
    with store.transaction() as transaction:
        quarantine_keyless(transaction, feed)
        return insert_new(
            transaction, feed.select(*COLUMNS, "arrival_id"), ["arrival_id"]
        )


def load_days(store: Store, feed: DataFrame, end_date: date) -> None:
    """Load every landing date not yet in the ledger, up to and including ``end_date``.

    Missed days are backfilled in one pass, producing the same table and ledger as loading each separately.
    A late-arriving day is loaded when it appears. Each day is loaded only once, so ``end_date`` should
    be a day that has ended.
    """
    with store.transaction() as transaction:
        pending = feed.filter(day_of("landed_at") <= end_date)
        if DAY_LEDGER in transaction:
            # The ledger is small enough to broadcast: one row per calendar day.
            loaded_days = F.broadcast(transaction.read(DAY_LEDGER).select("load_day"))
            pending = pending.join(
                loaded_days, day_of("landed_at") == F.col("load_day"), "left_anti"
            )
        # Filter by ID range to skip other days: Parquet statistics can prune on IDs, but not on timestamp_ntz.
        min_id, max_id = pending.agg(F.min("arrival_id"), F.max("arrival_id")).first()
        if min_id is None and DAY_LEDGER in transaction:
            return
        pending = pending.filter(F.col("arrival_id").between(min_id, max_id))
        ensure_request_table(transaction)
        initial_row_count = transaction.row_count(REQUESTS)
        quarantine_keyless(transaction, pending)
        pending = pending.select(
            *COLUMNS, day_of("landed_at").alias("load_day"), "arrival_id"
        )
        inserted = insert_new(transaction, pending, ["load_day", "arrival_id"])
        transaction.append(
            DAY_LEDGER, _build_ledger_rows(pending, inserted, initial_row_count)
        )


def _build_ledger_rows(
    received: DataFrame, inserted: DataFrame, initial_row_count: int
) -> DataFrame:
    received_counts = received.groupBy("load_day").agg(
        F.count("*").alias("received"), F.expr(f"count_if({KEY} IS NULL) AS keyless")
    )
    inserted_counts = inserted.groupBy("load_day").agg(
        F.count("*").alias("inserted"),
        F.count_if(day_of("created_date") < F.date_sub("load_day", 1)).alias(
            "backdated"
        ),
    )
    return (
        received_counts.join(inserted_counts, "load_day", "left")
        .fillna(0)
        .select(
            "load_day",
            "received",
            "keyless",
            "inserted",
            F.expr("received - keyless - inserted AS skipped"),
            "backdated",
            # This global window sees only one row per calendar day.
            (
                F.sum("inserted").over(Window.orderBy("load_day")) + initial_row_count
            ).alias("table_rows"),
        )
    )


def with_previous_values(
    transaction: Transaction, table: str, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the stored row's ``columns``, or null if the key is new."""
    stored = transaction.matching(table, df).select(
        KEY, F.struct(*columns).alias("previous")
    )
    return df.join(stored, KEY, "left")


def merge_latest(transaction: Transaction, feed: DataFrame) -> DataFrame:
    """Upsert the latest observation for each key, replacing any stored row in full.

    Only new or changed rows are written. They are returned with their ``previous`` values.
    """
    ensure_request_table(transaction)
    quarantine_keyless(transaction, feed)
    latest = last_per_key(
        feed.filter(f"{KEY} IS NOT NULL"), [KEY], RECENCY_COLUMNS
    ).select(*COLUMNS, *RECENCY_COLUMNS)
    with_previous = with_previous_values(transaction, REQUESTS, latest, VALUE_COLUMNS)
    changed = with_previous.filter(
        ~F.struct(*VALUE_COLUMNS).eqNullSafe(F.col("previous"))
    )
    return transaction.upsert(REQUESTS, with_null_lineage_columns(transaction, changed))


def merge_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Commit :func:`merge_latest`, and return the merged table with each row's ``change`` type."""
    with store.transaction() as transaction:
        ensure_request_table(transaction)
        existing = transaction.read(REQUESTS)
        changed = merge_latest(transaction, feed)
    unchanged = (
        BatchKeyFilter(changed, KEY)
        .remove_from(existing)
        .selectExpr(*COLUMNS, "'unchanged' AS change")
    )
    return unchanged.union(
        changed.selectExpr(*COLUMNS, "if(previous IS NULL, 'inserted', 'updated')")
    )


def run_insert_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new requests into the request table, and return them."""
    return insert_feed(
        create_scratch_store(spark, data_dir),
        read_table(spark, data_dir, "request_feed"),
    )


def run_daily_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day ledger after two incremental loads: one to the feed's midpoint, and one for the rest."""
    store = create_scratch_store(spark, data_dir)
    feed = read_table(spark, data_dir, "request_feed")
    date_range = feed.agg(
        F.min(day_of("landed_at")), F.max(day_of("landed_at"))
    ).first()
    first_day, last_day = (day or date.today() for day in date_range)
    load_days(store, feed, first_day + (last_day - first_day) // 2)
    load_days(Store(spark, store.root), feed, last_day)
    return store.read(DAY_LEDGER)


def run_upsert_latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request table after upserting the feed's closures and corrections."""
    return merge_feed(
        create_scratch_store(spark, data_dir),
        read_table(spark, data_dir, "request_feed"),
    )
