"""Dashboard metrics maintained incrementally from the feed.

Each job stores one observation per request. When it is replaced, the old group's count is decremented and the
new group's is incremented, so the cost of a batch scales with the number of requests it changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.analytics.dashboard import monthly_counts, rank_types
from kerbline.functions.numbers import percent
from kerbline.functions.rules import CLOSED, has_known_borough, is_heat_complaint
from kerbline.operators.incremental import apply_count_deltas, compute_count_deltas
from kerbline.plans.feed_load import RECENCY_COLUMNS
from kerbline.schema import KEY
from kerbline.sources.store import Store, Transaction
from kerbline.streaming.ingest import upsert_observations
from kerbline.streaming.runner import BatchHandler, replay, start_stream

LIVE_MONTHLY_VOLUME = "live_monthly_volume"
LIVE_HEAT_WINDOWS = "live_heat_windows"
LIVE_TYPE_COUNTS = "live_type_counts"
LIVE_TOP_TYPES = "live_top_types"


def _start_delta_stream(
    feed: DataFrame,
    store: Store,
    output_table: str,
    columns: Sequence[str],
    latest: bool,
    apply_moves: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that passes each batch's signed count deltas to ``apply_moves``.

    Each request is counted by its latest observation if ``latest`` is true, otherwise by the first to arrive.
    """
    order_by = RECENCY_COLUMNS if latest else ("arrival_id",)

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        upserted = upsert_observations(
            transaction,
            f"{output_table}_requests",
            batch,
            order_by,
            latest,
            remember=columns,
        )
        apply_moves(transaction, compute_count_deltas(upserted, columns))

    return start_stream(
        feed.select(KEY, *order_by, *columns),
        store,
        output_table,
        process_batch,
        interval,
    )


def _merge_stored_counts(
    transaction: Transaction, table: str, deltas: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    stored_counts = (
        transaction.read(table).select(*deltas.columns)
        if table in transaction
        else deltas.limit(0)
    )
    return apply_count_deltas(stored_counts, deltas, group_by)


def track_monthly_volume(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Count distinct requests by month and borough, using the first observation to arrive for each."""

    def update_counts(transaction: Transaction, row_deltas: DataFrame) -> None:
        counts = _merge_stored_counts(
            transaction,
            LIVE_MONTHLY_VOLUME,
            monthly_counts(row_deltas),
            ["month", "borough"],
        )
        transaction.replace(LIVE_MONTHLY_VOLUME, counts)

    columns = ["created_date", "borough"]
    return _start_delta_stream(
        feed,
        store,
        LIVE_MONTHLY_VOLUME,
        columns,
        latest=False,
        apply_moves=update_counts,
        interval=interval,
    )


def track_heat_windows(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Track each borough's share of heat complaints in 24-hour ``created_date`` windows that slide every 6 hours."""

    def update_counts(transaction: Transaction, row_deltas: DataFrame) -> None:
        deltas = row_deltas.filter(has_known_borough()).select(
            F.window("created_date", "24 hours", "6 hours")["start"].alias(
                "window_start"
            ),
            "borough",
            F.col("complaint_count").alias("total"),
            F.when(is_heat_complaint(), F.col("complaint_count"))
            .otherwise(0)
            .alias("heat_cnt"),
        )
        windows = _merge_stored_counts(
            transaction, LIVE_HEAT_WINDOWS, deltas, ["window_start", "borough"]
        )
        transaction.replace(
            LIVE_HEAT_WINDOWS,
            windows.withColumn("pct_heat", percent("heat_cnt", "total")),
        )

    columns = ["created_date", "borough", "complaint_type"]
    return _start_delta_stream(
        feed,
        store,
        LIVE_HEAT_WINDOWS,
        columns,
        latest=False,
        apply_moves=update_counts,
        interval=interval,
    )


def track_top_types(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Publish each borough's top ten complaint types after every batch, reflecting corrections and closures."""
    group_by = ["borough", "complaint_type"]

    def update_ranking(transaction: Transaction, row_deltas: DataFrame) -> None:
        open_count = f"if(status <=> '{CLOSED}', 0, complaint_count) AS open_count"
        deltas = row_deltas.filter(has_known_borough()).selectExpr(
            *group_by, "complaint_count", open_count
        )
        transaction.replace(
            LIVE_TYPE_COUNTS,
            _merge_stored_counts(transaction, LIVE_TYPE_COUNTS, deltas, group_by),
        )
        transaction.replace(
            LIVE_TOP_TYPES, rank_types(transaction.read(LIVE_TYPE_COUNTS))
        )

    return _start_delta_stream(
        feed,
        store,
        LIVE_TOP_TYPES,
        [*group_by, "status"],
        latest=True,
        apply_moves=update_ranking,
        interval=interval,
    )


def run_stream_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived feed and return the monthly request volume."""
    return replay(spark, data_dir, "request_feed", track_monthly_volume).read(
        LIVE_MONTHLY_VOLUME
    )


def run_stream_heat_share_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived feed and return the share of heat complaints per sliding window."""
    return replay(spark, data_dir, "request_feed", track_heat_windows).read(
        LIVE_HEAT_WINDOWS
    )


def run_stream_top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived feed and return the final ranking of complaint types."""
    return replay(spark, data_dir, "request_feed", track_top_types).read(LIVE_TOP_TYPES)
