"""Detect duplicate reports, cluster reports into incidents, and sessionize recurring requests by location.

Only requests with valid coordinates, a created date and a non-empty complaint type are included.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import arc_to_chord_m, great_circle_m
from kerbline.functions.rules import has_created_date, has_text, has_valid_coordinates
from kerbline.functions.times import (
    DAY,
    HOUR,
    SECOND,
    epoch_micros,
    hour_bucket,
    micros_between,
)
from kerbline.operators.components import connected_components
from kerbline.operators.joins import prepare_lookup_table
from kerbline.operators.neighbours import find_earlier_neighbours
from kerbline.operators.skew import split_hot_groups
from kerbline.schema import KEY
from kerbline.sources.scratch import checkpoint_rows
from kerbline.sources.tables import read_requests

# Two reports of the same type within this distance and time window are treated as the same incident.
DEFAULT_RADIUS_M = 100.0
DEFAULT_TIME_WINDOW = 2 * HOUR

_SITE_KEYS = ("latitude", "longitude", "complaint_type")
_VALID_CLOSED_DATE_SQL = "if(closed_date >= created_date, closed_date, NULL)"


def _filter_valid_reports(requests: DataFrame) -> DataFrame:
    return requests.filter(
        has_valid_coordinates() & has_created_date() & has_text("complaint_type")
    )


def _find_earlier_nearby_reports(
    requests: DataFrame, radius_m: float, time_window: int
) -> DataFrame:
    events = _filter_valid_reports(requests).select(
        F.col(KEY).alias("id"),
        F.col("complaint_type").alias("kind"),
        epoch_micros("created_date").alias("time"),
        "latitude",
        "longitude",
    )
    return find_earlier_neighbours(events, radius_m, time_window)


def nearby_duplicate_reports(
    requests: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
    time_window: int = DEFAULT_TIME_WINDOW,
) -> DataFrame:
    """Return likely duplicate requests, each with its number of candidate originals and the earliest candidate."""
    original = F.struct(
        "earliest.time",
        F.col("earliest.id").alias("original_key"),
        F.expr(f"(event.time - earliest.time) / {SECOND} AS gap_seconds"),
        great_circle_m(
            "event.latitude",
            "event.longitude",
            "earliest.latitude",
            "earliest.longitude",
        ).alias("metres"),
    )
    return (
        _find_earlier_nearby_reports(requests, radius_m, time_window)
        .select(F.col("event.id").alias(KEY), "size", original.alias("original"))
        .groupBy(KEY)
        .agg(F.sum("size").alias("candidates"), F.min("original").alias("original"))
        .selectExpr(
            KEY,
            "original.original_key",
            "candidates",
            "original.gap_seconds",
            "original.metres AS distance_m",
        )
    )


def incident_clusters(
    requests: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
    time_window: int = DEFAULT_TIME_WINDOW,
    dated: bool = False,
) -> DataFrame:
    """Assign each request to an incident, defined as a connected component of nearby reports.

    If ``dated`` is true, append the request's ``created_date`` as the last column.
    """
    # A report's earlier neighbours within one 3D grid cell are also neighbours of each other, so they are
    # already connected. One edge per cell therefore gives the same components as the full edge set.
    cell_size_m = arc_to_chord_m(radius_m) / math.sqrt(3) * 0.999
    cell_cols = [
        F.expr(f"floor(try_divide(earliest.{axis}, {cell_size_m!r}D))")
        for axis in "xyz"
    ]
    edges = (
        _find_earlier_nearby_reports(requests, radius_m, time_window)
        .groupBy(F.col("event.id").alias("a"), *cell_cols)
        .agg(F.min("earliest.id").alias("b"))
    )
    components = connected_components(edges).withColumnRenamed("node", KEY)
    labelled = checkpoint_rows(
        _filter_valid_reports(requests)
        .select(KEY, "created_date")
        .join(components, KEY, "left")
    )

    linked = labelled.filter("component IS NOT NULL")
    incidents = linked.groupBy("component").agg(
        F.min(KEY).alias("incident_key"),
        F.count("*").alias("reports"),
        F.min("created_date").alias("started"),
    )
    date_cols = ["created_date"] if dated else []
    clustered = linked.join(prepare_lookup_table(incidents), "component").select(
        KEY, "incident_key", "reports", "started", *date_cols
    )
    return clustered.union(
        labelled.filter("component IS NULL").selectExpr(
            KEY, KEY, "1L", "created_date", *date_cols
        )
    )


def repeat_location_episodes(requests: DataFrame, max_gap: int = 7 * DAY) -> DataFrame:
    """Sessionize requests by location and complaint type, returning sessions with at least two requests.

    A gap longer than ``max_gap`` starts a new session. ``returns`` counts the requests created when the
    previous request in the session was already closed.

    To avoid sorting all rows of a hot key in one partition, its requests are first aggregated per timestamp
    and merged within each hour, leaving one session per hour.
    """
    regular_reports, hot_reports = split_hot_groups(
        _filter_valid_reports(requests), _SITE_KEYS
    )
    time_exprs = ["created_date AS first_created", "created_date AS last_created"]
    sessions = regular_reports.selectExpr(
        *_SITE_KEYS,
        *time_exprs,
        f"{KEY} AS first_key",
        f"{_VALID_CLOSED_DATE_SQL} AS last_closed",
        "1L AS requests",
        "0L AS returns",
    )
    if hot_reports is not None:
        hot_sessions = (
            _sessionize_per_timestamp(hot_reports)
            .selectExpr("*", *time_exprs)
            .withColumn("hour", hour_bucket("created_date"))
        )
        sessions = sessions.union(
            _merge_sessions(hot_sessions, [*_SITE_KEYS, "hour"], max_gap).select(
                *sessions.columns
            )
        )
    episodes = _merge_sessions(sessions, _SITE_KEYS, max_gap).filter("requests > 1")
    return episodes.select(
        "first_key", *_SITE_KEYS, "first_created", "last_created", "requests", "returns"
    )


def _sessionize_per_timestamp(reports: DataFrame) -> DataFrame:
    """Aggregate reports into one session per location, complaint type and timestamp.

    A request counts towards ``returns`` if the previous one in key order was closed at that same timestamp.
    """
    last_closed_sql = f"max_by({_VALID_CLOSED_DATE_SQL}, {KEY})"
    return reports.groupBy(*_SITE_KEYS, "created_date").agg(
        F.min(KEY).alias("first_key"),
        F.expr(f"{last_closed_sql} AS last_closed"),
        F.count("*").alias("requests"),
        F.expr(
            f"count_if(closed_date = created_date) - int({last_closed_sql} <=> created_date) AS returns"
        ),
    )


def _merge_sessions(
    sessions: DataFrame, group_cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge consecutive sessions in each group that are at most ``max_gap`` apart."""
    ordered_window = Window.partitionBy(*group_cols).orderBy(
        "first_created", "first_key"
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lag_cols = {
        f"previous_{name}": F.lag(f"last_{name}").over(ordered_window)
        for name in ("created", "closed")
    }
    return (
        sessions.withColumns(lag_cols)
        .withColumn(
            "continues", micros_between("previous_created", "first_created") <= max_gap
        )
        .withColumn(
            "run",
            F.last(F.expr("if(continues, NULL, first_key)"), ignorenulls=True).over(
                cumulative_window
            ),
        )
        .groupBy(*group_cols, F.col("run").alias("first_key"))
        .agg(
            F.expr(
                "max_by(last_closed, struct(first_created, first_key)) AS last_closed"
            ),
            F.expr(
                "sum(returns) + count_if(continues AND previous_closed <= first_created) AS returns"
            ),
            F.sum("requests").alias("requests"),
            F.min("first_created").alias("first_created"),
            F.max("last_created").alias("last_created"),
        )
    )


def run_nearby_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicates of earlier nearby reports, which inflate request counts."""
    return nearby_duplicate_reports(read_requests(spark, data_dir))


def run_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports into distinct incidents."""
    return incident_clusters(read_requests(spark, data_dir))


def run_repeat_location_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of repeated requests at one location, including recurrences after closure."""
    return repeat_location_episodes(read_requests(spark, data_dir))
