"""Streaming ingestion of API pages and feed observations into request tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbline.operators.keys import first_per_key, last_per_key
from kerbline.plans.api_load import validate_entries, load_entries
from kerbline.plans.feed_load import (
    RECENCY_COLUMNS,
    quarantine_keyless,
    with_previous_values,
)
from kerbline.plans.request_table import REQUESTS, ensure_request_table
from kerbline.schema import COLUMNS, KEY
from kerbline.sources.scratch import spooled
from kerbline.sources.store import Store, Transaction
from kerbline.streaming.runner import replay, start_stream

CURRENT_REQUESTS = "current_requests"


def upsert_observations(
    transaction: Transaction,
    table: str,
    observations: DataFrame,
    order_by: Sequence[str],
    latest: bool,
    remember: Sequence[str] = (),
) -> DataFrame:
    """Upsert the last observation per key by ``order_by``, or the first if ``latest`` is false.

    Observations may arrive in any order. Returns the upserted rows, with the ``remember`` columns of each replaced
    row in ``previous``. Per-key state is stored in a Parquet table, so the executors hold none of it.
    """
    transaction.ensure(table, dict(observations.dtypes), key=[KEY], sort_by=[KEY])
    keyed_rows = observations.filter(f"{KEY} IS NOT NULL")
    deduplicated = (last_per_key if latest else first_per_key)(
        keyed_rows, [KEY], order_by
    )
    incoming_order = ", ".join(order_by)
    stored_order = ", ".join(f"previous.{name}" for name in order_by)
    should_upsert = f"previous IS NULL OR struct({incoming_order}) {'>' if latest else '<'} struct({stored_order})"
    return transaction.upsert(
        table,
        with_previous_values(
            transaction, table, deduplicated, [*order_by, *remember]
        ).filter(should_upsert),
    )


def ingest_pages(
    pages: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Store the first record of each request, along with its ``page_id``. Pages must arrive in order."""

    def load_batch(transaction: Transaction, batch: DataFrame) -> None:
        ensure_request_table(transaction, {"page_id": "bigint"})
        with spooled(batch, store.spark) as entries:
            load_entries(transaction, entries)

    return start_stream(validate_entries(pages), store, REQUESTS, load_batch, interval)


def upsert_latest(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert each request's latest state. A late-arriving older state never overwrites a newer one."""

    def merge_batch(transaction: Transaction, batch: DataFrame) -> None:
        quarantine_keyless(transaction, batch)
        upsert_observations(
            transaction,
            CURRENT_REQUESTS,
            batch.select(*COLUMNS, *RECENCY_COLUMNS),
            RECENCY_COLUMNS,
            latest=True,
        )

    return start_stream(feed, store, CURRENT_REQUESTS, merge_batch, interval)


def run_stream_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived API pages into an empty store and return the request table."""
    return replay(spark, data_dir, "api_pages", ingest_pages).read(REQUESTS)


def run_stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived feed and return each request's current state."""
    return replay(spark, data_dir, "request_feed", upsert_latest).read(CURRENT_REQUESTS)
