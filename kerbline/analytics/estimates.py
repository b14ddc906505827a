"""Sketch-based aggregates for when exact ones are too expensive. All rows are read, but only sketches are shuffled."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.analytics.response_times import filter_valid_closures
from kerbline.functions.rules import (
    has_created_date,
    has_known_borough,
    has_valid_coordinates,
)
from kerbline.functions.times import HOUR, month_of
from kerbline.sources.scratch import checkpoint_with_metrics
from kerbline.sources.tables import read_requests


def _select_geolocated_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with valid coordinates. Adding zero normalizes -0.0 to 0.0, so equal values are bitwise equal."""
    return requests.filter(has_valid_coordinates()).withColumns(
        {name: F.col(name) + 0.0 for name in ("latitude", "longitude")}
    )


def approx_response_quantiles(requests: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50 and p90 hours to close per agency and month. Agency subtotal rows have a null month.

    Each estimate is an observed duration with a relative rank error of at most about ``1 / accuracy``.
    """
    return (
        filter_valid_closures(requests)
        .withColumn("month", month_of("created_date"))
        .groupingSets([("agency", "month"), ("agency",)], "agency", "month")
        .agg(
            F.count("*").alias("closures"),
            F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("micros"),
        )
        .selectExpr(
            "agency",
            "month",
            "closures",
            f"micros[0] / {HOUR} AS p50_hours",
            f"micros[1] / {HOUR} AS p90_hours",
        )
    )


def approx_distinct_locations(requests: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate the number of distinct locations per borough and month, per borough, and citywide.

    Totals are unions of the monthly HyperLogLog sketches. Each sketch has ``2 ** precision`` registers,
    giving a standard error of 0.6% at the default precision.
    """
    monthly_sketches = (
        _select_geolocated_requests(
            requests.filter(has_created_date() & has_known_borough())
        )
        .groupBy("borough", month_of("created_date").alias("month"))
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg(F.xxhash64("latitude", "longitude"), precision).alias(
                "sketch"
            ),
        )
    )
    return monthly_sketches.rollup("borough", "month").agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("locations"),
    )


def approx_frequent_locations(requests: DataFrame, support: float = 0.001) -> DataFrame:
    """Find heavy hitters: locations whose share of all geolocated requests exceeds ``support``.

    The first pass counts requests in a fixed number of hash buckets, fewer than ``1 / support`` of which can
    exceed the threshold. The second pass counts locations in those buckets only, so there are no false negatives,
    the counts are exact, and the long tail of locations is never shuffled.
    """
    locations = _select_geolocated_requests(requests).select("latitude", "longitude")
    locations = locations.withColumn(
        "bucket", F.pmod(F.xxhash64("latitude", "longitude"), math.ceil(32 / support))
    )
    bucket_counts, total = checkpoint_with_metrics(
        locations.groupBy("bucket").count(), F.expr("coalesce(sum(count), 0)")
    )
    is_frequent = F.col("count") > support * total
    return (
        locations.join(
            F.broadcast(bucket_counts.filter(is_frequent)), "bucket", "left_semi"
        )
        .groupBy("latitude", "longitude")
        .count()
        .filter(is_frequent)
        .selectExpr(
            "latitude", "longitude", "count AS estimated_count", f"{total}L AS total"
        )
    )


def run_approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response time quantiles by agency and month in a single scan."""
    return approx_response_quantiles(read_requests(spark, data_dir))


def run_approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts alongside approximate distinct location counts."""
    return approx_distinct_locations(read_requests(spark, data_dir))


def run_approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that account for more than 0.1% of geolocated requests."""
    return approx_frequent_locations(read_requests(spark, data_dir))
