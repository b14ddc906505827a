"""Aggregations for the dashboard and its two borough selectors.

The queries accept either raw requests or pre-aggregated rows weighted by ``complaint_count``, such as the output
of :func:`rollup`, which lets several queries share one scan. String comparisons are always sensitive to case,
whitespace and accents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import percent
from kerbline.functions.rules import (
    HEAT_COMPLAINT_TYPE,
    UNSPECIFIED,
    has_known_borough,
    has_text,
)
from kerbline.functions.times import month_of
from kerbline.operators.ranking import top_per_group, with_overrepresentation
from kerbline.sources.scratch import checkpoint_rows, checkpoint_with_metrics
from kerbline.sources.tables import read_requests


def rollup(requests: DataFrame) -> DataFrame:
    """Count requests by month, borough and complaint type, with each group's date range."""
    return requests.groupBy(
        month_of("created_date").alias("month"), "borough", "complaint_type"
    ).agg(
        F.count("*").alias("complaint_count"),
        F.min("created_date").alias("min_date"),
        F.max("created_date").alias("max_date"),
    )


def _ensure_rollup_columns(requests: DataFrame) -> DataFrame:
    """Add any missing rollup columns, treating each raw request as a group with a count of 1."""
    if "created_date" not in requests.columns:
        return requests
    defaults = {
        "month": month_of("created_date"),
        "complaint_count": F.expr("1L"),
        "min_date": F.expr("created_date"),
        "max_date": F.expr("created_date"),
    }
    return requests.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in requests.columns
        }
    )


def _count_by(requests: DataFrame, *keys: str) -> DataFrame:
    return (
        _ensure_rollup_columns(requests)
        .groupBy(*keys)
        .agg(F.sum("complaint_count").alias("complaint_count"))
    )


def summary_kpis(requests: DataFrame) -> DataFrame:
    """Return a single row with the request count, known borough count and date range."""
    return _ensure_rollup_columns(requests).agg(
        F.expr("coalesce(sum(complaint_count), 0) AS total_requests"),
        F.count_distinct(F.when(has_known_borough(), F.col("borough"))).alias(
            "borough_count"
        ),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )


def monthly_counts(requests: DataFrame) -> DataFrame:
    """Count requests per month and borough, including 'Unspecified' but excluding null and empty boroughs."""
    return (
        _count_by(requests, "month", "borough")
        .filter("month IS NOT NULL")
        .filter(has_text("borough"))
    )


def monthly_volume(requests: DataFrame) -> DataFrame:
    """Return :func:`monthly_counts` sorted for display: by month, then by descending count."""
    return monthly_counts(requests).orderBy(
        "month", F.desc("complaint_count"), "borough"
    )


def _count_by_borough_and_type(requests: DataFrame) -> DataFrame:
    return _count_by(requests, "borough", "complaint_type").filter(has_known_borough())


def rank_types(type_counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each borough's top non-empty complaint types, ranked in ``place``. Ties break by ascending type."""
    valid_type_counts = type_counts.filter(has_text("complaint_type"))
    return top_per_group(
        valid_type_counts,
        ["borough"],
        [F.desc("complaint_count"), "complaint_type"],
        limit,
    )


def top_complaint_types(requests: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent complaint types in each known borough."""
    return (
        rank_types(_count_by_borough_and_type(requests), limit)
        .orderBy("borough", "place")
        .drop("place")
    )


def heat_share(
    requests: DataFrame, complaint_type: str = HEAT_COMPLAINT_TYPE
) -> DataFrame:
    """Return the share of ``complaint_type`` in each known borough, omitting boroughs with no such requests."""
    matching_count = F.when(
        F.col("complaint_type") == complaint_type, F.col("complaint_count")
    )
    return (
        _ensure_rollup_columns(requests)
        .filter(has_known_borough())
        .groupBy("borough")
        .agg(
            F.sum(matching_count).alias("heat_cnt"),
            F.sum("complaint_count").alias("total"),
        )
        .filter("heat_cnt > 0")
        .withColumn("pct_heat", percent("heat_cnt", "total"))
        .orderBy(F.desc("pct_heat"), "borough")
    )


def borough_type_ratios(requests: DataFrame) -> DataFrame:
    """Counts, totals and overrepresentation ``ratio`` of every type in every known borough."""
    return with_overrepresentation(
        _count_by_borough_and_type(requests), "borough", "complaint_type"
    )


def overrepresented_types(
    requests: DataFrame, more_than: int = 500, limit: int = 25
) -> DataFrame:
    """Return the (borough, complaint type) pairs with the highest ratio of borough share to citywide share.

    Null types and pairs with ``more_than`` requests or fewer count towards the totals but are not returned.
    """
    return (
        borough_type_ratios(requests)
        .filter(f"complaint_type IS NOT NULL AND complaint_count > {more_than:d}")
        .select(
            "borough",
            "complaint_type",
            percent("complaint_count", "area_total").alias("borough_pct"),
            percent("category_total", "city_total").alias("city_pct"),
            F.col("ratio").alias("overrepresentation_ratio"),
        )
        .orderBy(F.desc("overrepresentation_ratio"), "borough", "complaint_type")
        .limit(limit)
    )


def borough_options(requests: DataFrame) -> DataFrame:
    """Return the options for the 'volume' and 'top_types' selectors, with their position and default flag."""
    options = (
        _ensure_rollup_columns(requests)
        .filter(has_text("borough"))
        .groupBy("borough")
        .agg(
            F.expr("bool_or(month IS NOT NULL) AS volume"),
            F.bool_or(has_known_borough() & has_text("complaint_type")).alias(
                "top_types"
            ),
        )
        .unpivot("borough", ["volume", "top_types"], "selector", "offered")
        .filter("offered")
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("selector").orderBy("borough")),
        )
    )
    is_default = F.when(F.expr("selector = 'volume'"), has_known_borough()).otherwise(
        F.expr("position = 1")
    )
    return options.select(
        "selector", "borough", "position", is_default.alias("is_default")
    )


def selected_borough_volume(
    requests: DataFrame, boroughs: Sequence[str] | None = None
) -> DataFrame:
    """Return monthly counts for the selected boroughs, defaulting to all known boroughs."""
    is_selected = (
        has_known_borough()
        if boroughs is None
        else F.col("borough").isin(list(boroughs))
    )
    return monthly_counts(requests).filter(is_selected)


def selected_borough_top_types(
    requests: DataFrame, borough: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the most frequent complaint types in one borough, defaulting to the selector's first option."""
    counts = _count_by_borough_and_type(requests).filter(has_text("complaint_type"))
    if borough is not None:
        counts = counts.filter(F.col("borough") == borough)
    # Sorting by borough first lets a single top-k find both the first borough and its top types.
    sort_cols = ["borough", F.desc("complaint_count"), "complaint_type"]
    top_rows, first_borough = checkpoint_with_metrics(
        counts.orderBy(*sort_cols).limit(limit), F.min("borough")
    )
    return (
        top_rows.filter(F.col("borough") == F.lit(first_borough))
        .orderBy(*sort_cols)
        .limit(limit)
    )


def run_summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs shown at the top of the dashboard."""
    return summary_kpis(read_requests(spark, data_dir))


def run_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts per month and borough for the dashboard's bar chart."""
    return monthly_volume(read_requests(spark, data_dir))


def run_top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent complaint types per borough."""
    return top_complaint_types(read_requests(spark, data_dir))


def run_heat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of heat and hot water complaints per borough."""
    return heat_share(read_requests(spark, data_dir))


def run_overrepresented_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most overrepresented (borough, complaint type) pairs relative to the city."""
    return overrepresented_types(read_requests(spark, data_dir))


def run_borough_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the dashboard's borough selectors."""
    return borough_options(read_requests(spark, data_dir))


def run_selected_borough_volume(
    spark: SparkSession,
    data_dir: str,
    chosen: Sequence[str] = ("KELDWICK", "TULLEN ISLE", UNSPECIFIED),
) -> DataFrame:
    """Return the union of monthly counts for the 'default' and 'chosen' selections, using a single scan."""
    counts = checkpoint_rows(monthly_counts(read_requests(spark, data_dir)))
    default_volume = selected_borough_volume(counts).selectExpr(
        "'default' AS selection", "*"
    )
    return default_volume.union(
        selected_borough_volume(counts, chosen).selectExpr("'chosen' AS selection", "*")
    )


def run_selected_borough_top_types(
    spark: SparkSession, data_dir: str, borough: str | None = None
) -> DataFrame:
    """Return the top complaint types for the borough selected on the dashboard."""
    return selected_borough_top_types(read_requests(spark, data_dir), borough)
