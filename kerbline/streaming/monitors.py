"""Streaming monitors for input data quality and request closure deadlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.rules import CLOSED, MAX_CLOSURE_DURATION
from kerbline.functions.times import DAY, HOUR, day_of, epoch_micros, micros_between
from kerbline.quality.csv_profile import explode_column_values, build_profile_aggregates
from kerbline.schema import KEY
from kerbline.sources.csv_files import parse_file_contents
from kerbline.sources.scratch import spooled
from kerbline.sources.store import Store, Transaction
from kerbline.streaming.runner import replay, start_stream

DAILY_CSV_PROFILE = "daily_csv_profile"
FEED_DELAYS = "feed_delays"
SEEN_ARRIVALS = "seen_arrivals"
CLOSURE_OUTCOMES = "closure_outcomes"

_OUTCOME_TYPES = {
    KEY: "bigint",
    "agency": "string",
    "first_seen": "timestamp_ntz",
    "closed_seen": "timestamp_ntz",
    "outcome": "string",
    "reopened": "boolean",
    "first_arrival": "bigint",
    "last_seen_open": "timestamp_ntz",
    "deadline": "bigint",  # Epoch microseconds: Parquet predicate pushdown works on integers but not on timestamps.
}


def profile_csv_files(
    files: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Profile CSV columns by landing date and header name, so a corrupt download is detected the same day."""
    group_keys = ["day", "column_name"]
    profile_df = (
        explode_column_values(
            parse_file_contents(
                files.select(day_of("landed_at").alias("day"), "content")
            )
        )
        .filter("array_position(header, column_name) = place + 1")
        .groupBy(*group_keys)
        .agg(F.expr("count_if(record_no = 0) AS files"), *build_profile_aggregates())
    )

    def upsert_profile(transaction: Transaction, updates_df: DataFrame) -> None:
        transaction.ensure(DAILY_CSV_PROFILE, dict(updates_df.dtypes), group_keys)
        transaction.upsert(DAILY_CSV_PROFILE, updates_df)

    return start_stream(profile_df, store, DAILY_CSV_PROFILE, upsert_profile, interval)


def track_late_arrivals(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """For each event date, count redeliveries and the events that arrived within an hour, within a day or later."""
    deliveries = feed.select(
        "arrival_id",
        "landed_at",
        day_of("observed_at").alias("day"),
        micros_between("observed_at", "landed_at").alias("delay"),
    )
    return start_stream(deliveries, store, FEED_DELAYS, _count_deliveries, interval)


def _count_deliveries(transaction: Transaction, deliveries: DataFrame) -> None:
    """Add a batch to the daily metrics. Streaming ``dropDuplicates`` would shuffle all copies of a row to one task."""
    new_events_df = transaction.append_new(
        SEEN_ARRIVALS, deliveries.distinct(), ["arrival_id"]
    )
    # In the union, every delivery appears with a null delay, and an event's first delivery also appears with its delay.
    count_exprs = {
        "sightings": "count(delay)",
        "on_time": f"count_if(delay <= {HOUR})",
        "delayed": f"count_if(delay > {HOUR} AND delay <= {DAY})",
        "late": f"count_if(delay > {DAY})",
        "redelivered": "count_if(delay IS NULL) - count(delay)",
    }
    metrics_df = (
        deliveries.drop("delay")
        .unionByName(new_events_df, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
            F.max("landed_at").alias("complete_at"),
        )
    )
    if FEED_DELAYS in transaction:
        by_day = metrics_df.unionByName(transaction.read(FEED_DELAYS)).groupBy("day")
        metrics_df = by_day.agg(
            *(F.sum(c).alias(c) for c in count_exprs),
            F.max("complete_at").alias("complete_at"),
        )
    transaction.replace(FEED_DELAYS, metrics_df)


def track_closures(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Track each request's closure outcome: 'pending', 'overdue', 'closed' or 'closed_late'.

    The deadline is 30 days after the request's first event. It expires based on the feed's maximum event time.
    """
    events_df = feed.selectExpr(
        KEY,
        "agency",
        "observed_at AS first_seen",
        "arrival_id AS first_arrival",
        f"if(status = '{CLOSED}', observed_at, NULL) AS closed_seen",
        f"if(status != '{CLOSED}', observed_at, NULL) AS last_seen_open",
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with spooled(batch_df, store.spark) as new_events_df:
            _record_outcomes(transaction, new_events_df)

    return start_stream(events_df, store, CLOSURE_OUTCOMES, process_batch, interval)


def _merge_timelines(transaction: Transaction, events_df: DataFrame) -> DataFrame:
    """Merge new events with each request's stored summary. It has the event columns, so no other state is needed."""
    keyed_df = events_df.filter(f"{KEY} IS NOT NULL")
    stored_df = transaction.matching(CLOSURE_OUTCOMES, keyed_df).join(
        keyed_df.select(KEY).distinct(), KEY, "left_semi"
    )
    return (
        keyed_df.union(stored_df.select(*keyed_df.columns))
        .groupBy(KEY)
        .agg(
            F.min(F.struct("first_seen", "first_arrival", "agency")).alias("first"),
            F.min("closed_seen").alias("closed_seen"),
            F.max("last_seen_open").alias("last_seen_open"),
        )
        .select(KEY, "first.*", "closed_seen", "last_seen_open")
    )


def _record_outcomes(transaction: Transaction, events_df: DataFrame) -> None:
    """Upsert outcomes for the requests in a batch, and mark other pending requests past their deadline as overdue."""
    transaction.ensure(
        CLOSURE_OUTCOMES, _OUTCOME_TYPES, key=[KEY], sort_by=["deadline"]
    )
    table = transaction.tables[CLOSURE_OUTCOMES]
    prev_max_event_time = F.lit(table.bookmark)
    table.bookmark = events_df.agg(
        F.greatest(F.max(epoch_micros("first_seen")), prev_max_event_time)
    ).first()[0]
    max_event_time = F.lit(table.bookmark)
    deadline = F.col("deadline")

    outcome = (
        F.when(epoch_micros("closed_seen") < deadline, "closed")
        .when(F.col("closed_seen").isNotNull(), "closed_late")
        .when(deadline <= max_event_time, "overdue")
        .otherwise("pending")
    )
    batch_outcomes_df = (
        _merge_timelines(transaction, events_df)
        .withColumn("deadline", epoch_micros("first_seen") + MAX_CLOSURE_DURATION)
        .withColumns(
            {
                "outcome": outcome,
                "reopened": F.expr("coalesce(last_seen_open > closed_seen, false)"),
            }
        )
        .select(*_OUTCOME_TYPES)
    )
    has_expired = F.expr("outcome = 'pending'") & deadline.between(
        prev_max_event_time, max_event_time
    )
    expired_df = (
        transaction.matching(
            CLOSURE_OUTCOMES, transaction.versions(CLOSURE_OUTCOMES).filter(has_expired)
        )
        .filter(has_expired)
        .join(events_df.select(KEY).distinct(), KEY, "left_anti")
        .withColumn("outcome", F.lit("overdue"))
    )
    transaction.upsert(CLOSURE_OUTCOMES, batch_outcomes_df.unionByName(expired_df))


def run_stream_csv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived CSV files and return the daily column profile."""
    return replay(spark, data_dir, "csv_files", profile_csv_files).read(
        DAILY_CSV_PROFILE
    )


def run_stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived feed and return each day's delay metrics and last arrival time."""
    return replay(spark, data_dir, "request_feed", track_late_arrivals).read(
        FEED_DELAYS
    )


def run_stream_closure_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived feed and return each request's outcome against the 30-day deadline."""
    outcomes_df = replay(spark, data_dir, "request_feed", track_closures).read(
        CLOSURE_OUTCOMES
    )
    return outcomes_df.select(
        KEY, "agency", "first_seen", "closed_seen", "outcome", "reopened"
    )
