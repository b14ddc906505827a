"""Build the history of each request's status and agency as validity periods (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import HOUR, epoch_micros, hour_bucket, micros_between
from kerbline.operators.keys import last_per_key
from kerbline.operators.quantiles import exact_quantiles
from kerbline.operators.skew import split_hot_groups
from kerbline.schema import KEY
from kerbline.sources.scratch import checkpoint_rows
from kerbline.sources.store import Store
from kerbline.sources.tables import read_table

STATUS_HISTORY = "status_history"

_KEY_WINDOW = f"OVER (PARTITION BY {KEY} ORDER BY observed_at)"
_KEY_HOUR_WINDOW = f"OVER (PARTITION BY {KEY}, hour ORDER BY observed_at)"
_EARLIER_HOURS_WINDOW = f"OVER (PARTITION BY {KEY} ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_LATER_HOURS_WINDOW = f"OVER (PARTITION BY {KEY} ORDER BY hour DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def status_history(feed: DataFrame) -> DataFrame:
    """Return one row per period in which a request's status and agency were unchanged.

    Observations with the same key and timestamp are deduplicated, keeping the last arrival.
    """
    observations = feed.filter(f"{KEY} IS NOT NULL").selectExpr(
        KEY, "observed_at", "arrival_id", "struct(status, agency) AS state"
    )
    regular_rows, hot_key_rows = split_hot_groups(observations, [KEY])
    # The aggregation and all subsequent windows reuse a single shuffle by key.
    periods = _detect_changes(regular_rows.repartition(KEY), [KEY]).selectExpr(
        KEY,
        f"row_number() {_KEY_WINDOW} AS version",
        "state.*",
        "observed_at AS valid_from",
        f"lead(observed_at) {_KEY_WINDOW} AS valid_to",
        f"coalesce(lead(place) {_KEY_WINDOW}, size + 1) - place AS sightings",
    )
    return (
        periods
        if hot_key_rows is None
        else periods.unionByName(_build_hot_key_periods(hot_key_rows))
    )


def _detect_changes(observations: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return each group's first observation and state changes, with row number ``place`` and group ``size``."""
    partition_clause = f"PARTITION BY {', '.join(group_columns)}"
    return (
        last_per_key(observations, [KEY, "observed_at"], ["arrival_id"])
        .selectExpr(
            *group_columns,
            "observed_at",
            "state",
            f"row_number() OVER ({partition_clause} ORDER BY observed_at) AS place",
            f"state IS DISTINCT FROM lag(state) OVER ({partition_clause} ORDER BY observed_at) AS is_turn",
            f"count(*) OVER ({partition_clause}) AS size",
        )
        .filter("is_turn")
    )


def _build_hot_key_periods(observations: DataFrame) -> DataFrame:
    """Build validity periods for hot keys, which have too many rows to sort in one partition.

    Changes are detected within hourly buckets, then linked across buckets using one summary row per bucket.
    Buckets are also split at timestamp percentiles, so that a burst is spread over many buckets.
    """
    observed_micros = epoch_micros("observed_at")
    (boundaries,) = observations.agg(
        F.percentile_approx(
            observed_micros, [percent / 100 for percent in range(1, 100)]
        )
    ).first()
    bucket_offset = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < observed_micros)
    )
    changes = checkpoint_rows(
        _detect_changes(
            observations.withColumn("hour", hour_bucket("observed_at") + bucket_offset),
            [KEY, "hour"],
        )
    )
    next_start_expr = f"coalesce(lead(start) {_KEY_HOUR_WINDOW}, later_start)"
    return (
        changes.join(_compute_hour_context(changes), [KEY, "hour"])
        .filter("place > 1 OR opens_period")
        .selectExpr(
            "*", "struct(observed_at, earlier_sightings + place AS ordinal) AS start"
        )
        .selectExpr(
            "*",
            f"{next_start_expr} AS next",
            f"int(earlier_periods + row_number() {_KEY_HOUR_WINDOW}) AS version",
        )
        .selectExpr(
            KEY,
            "version",
            "state.*",
            "observed_at AS valid_from",
            "next.observed_at AS valid_to",
            "coalesce(next.ordinal, all_sightings + 1) - start.ordinal AS sightings",
        )
    )


def _compute_hour_context(changes: DataFrame) -> DataFrame:
    """Compute the running counts and period boundaries that link each key's hourly buckets."""
    hour_summaries = changes.groupBy(KEY, "hour").agg(
        F.min(F.struct("place", "observed_at", "state")).alias("first_turn"),
        F.expr(
            "min(if(place > 1, struct(place, observed_at, state), NULL)) AS second_turn"
        ),
        F.max_by("state", "place").alias("last_state"),
        F.count("*").alias("turns"),
        F.max("size").alias("hour_size"),
    )
    first_start_expr = "if(turn IS NULL, NULL, struct(turn.observed_at, earlier_sightings + turn.place AS ordinal))"
    return (
        hour_summaries.selectExpr(
            "*",
            f"first_turn.state IS DISTINCT FROM last(last_state) {_EARLIER_HOURS_WINDOW} AS opens_period",
            f"coalesce(sum(hour_size) {_EARLIER_HOURS_WINDOW}, 0) AS earlier_sightings",
        )
        .selectExpr("*", "if(opens_period, first_turn, second_turn) AS turn")
        .selectExpr(
            KEY,
            "hour",
            "opens_period",
            "earlier_sightings",
            f"coalesce(sum(turns - 1 + int(opens_period)) {_EARLIER_HOURS_WINDOW}, 0) AS earlier_periods",
            f"last({first_start_expr}, true) {_LATER_HOURS_WINDOW} AS later_start",
            f"earlier_sightings + hour_size + coalesce(sum(hour_size) {_LATER_HOURS_WINDOW}, 0) AS all_sightings",
        )
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count status and agency transitions, with the p50 and p90 hours spent in the preceding state.

    Transitions out of 'Closed' are reopenings, which the stored table cannot show.
    """
    next_versions = history.selectExpr(
        KEY, "version - 1 AS version", "status AS to_status", "agency AS to_agency"
    )
    transitions = history.join(next_versions, [KEY, "version"]).select(
        F.col("status").alias("from_status"),
        "to_status",
        F.expr("agency IS DISTINCT FROM to_agency AS agency_changed"),
        micros_between("valid_from", "valid_to").alias("wait"),
    )
    group_columns = ["from_status", "to_status", "agency_changed"]
    return exact_quantiles(
        checkpoint_rows(transitions), group_columns, "wait", {"p50": 0.5, "p90": 0.9}
    ).selectExpr(
        *group_columns,
        "size AS transitions",
        f"p50 / {HOUR} AS p50_hours",
        f"p90 / {HOUR} AS p90_hours",
    )


def write_status_history(store: Store, feed: DataFrame) -> DataFrame:
    """Rebuild the history table from the whole feed, and return it as written."""
    with store.transaction() as transaction:
        transaction.replace(STATUS_HISTORY, status_history(feed))
    return transaction.read(STATUS_HISTORY)


def run_request_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed's history table for point-in-time queries."""
    return write_status_history(
        Store.temporary(spark), read_table(spark, data_dir, "request_feed")
    )


def run_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and durations of the feed's status transitions."""
    return status_transitions(run_request_status_history(spark, data_dir))
