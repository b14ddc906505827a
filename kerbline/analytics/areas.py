"""Borough and zip code metrics, compared with each other and with citywide totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.analytics.dashboard import borough_type_ratios
from kerbline.analytics.response_times import rounded_median_duration
from kerbline.functions.numbers import percent
from kerbline.functions.rules import (
    has_created_date,
    has_known_borough,
    has_text,
    has_valid_zip,
    is_heat_complaint,
)
from kerbline.functions.times import DAY, month_of
from kerbline.operators.ranking import argmax, top_per_group, with_overrepresentation
from kerbline.sources.scratch import checkpoint_rows
from kerbline.sources.tables import read_requests, read_table


def borough_scorecard(requests: DataFrame, more_than: int = 500) -> DataFrame:
    """Return volume, top complaint type, heat share, median response time and standout type per known borough.

    The standout type is the most overrepresented type with more than ``more_than`` requests in the borough.
    """
    is_standout_candidate = F.expr(
        f"complaint_type IS NOT NULL AND complaint_count > {more_than:d}"
    )
    borough_stats = (
        borough_type_ratios(requests)
        .groupBy("borough")
        .agg(
            F.sum("complaint_count").alias("requests"),
            F.max("city_total").alias("city_total"),
            F.sum(
                F.when(is_heat_complaint(), F.col("complaint_count")).otherwise(0)
            ).alias("heat_count"),
            argmax(
                "complaint_type", "complaint_count", has_text("complaint_type")
            ).alias("top_type"),
            argmax("complaint_type", "ratio", is_standout_candidate).alias(
                "standout_type"
            ),
        )
    )
    medians = rounded_median_duration(
        requests.filter(has_known_borough()), "borough", "median_days", DAY
    )
    return borough_stats.join(medians, "borough", "left").select(
        "borough",
        "requests",
        percent("requests", "city_total").alias("city_pct"),
        "top_type",
        percent("heat_count", "requests").alias("pct_heat"),
        "median_days",
        "standout_type",
    )


def monthly_borough_ranking(requests: DataFrame) -> DataFrame:
    """Return volume rank, volume share, month-over-month change and heat share per known borough and month."""
    counts = (
        requests.filter(has_created_date() & has_known_borough())
        .groupBy(month_of("created_date").alias("month"), "borough")
        .agg(
            F.count("*").alias("complaint_count"),
            F.count_if(is_heat_complaint()).alias("heat_count"),
        )
    )
    month_window = Window.partitionBy("month")
    borough_window = Window.partitionBy("borough").orderBy("month")
    has_previous_month = F.lag("month").over(borough_window) == F.add_months(
        "month", -1
    )
    change = F.when(
        has_previous_month,
        F.col("complaint_count") - F.lag("complaint_count").over(borough_window),
    )
    return counts.select(
        "month",
        "borough",
        "complaint_count",
        F.rank()
        .over(month_window.orderBy(F.desc("complaint_count")))
        .alias("volume_rank"),
        percent("complaint_count", F.sum("complaint_count").over(month_window)).alias(
            "month_pct"
        ),
        change.alias("change"),
        percent("heat_count", "complaint_count").alias("pct_heat"),
    )


def complaint_family_share(requests: DataFrame) -> DataFrame:
    """Compare each complaint family's share in each known borough with its citywide share.

    The family is the complaint type's prefix, e.g. 'Noise' for 'Noise - Venue'.
    """
    group_cols = ["borough", "family"]
    valid_requests = requests.filter(has_known_borough() & has_text("complaint_type"))
    valid_requests = valid_requests.withColumn(
        "family", F.substring_index("complaint_type", " - ", 1)
    )
    counts = valid_requests.groupBy(*group_cols).agg(
        F.count("*").alias("complaint_count"),
        F.count_distinct("complaint_type").alias("type_count"),
    )
    top_descriptors = (
        valid_requests.groupBy(*group_cols, "descriptor")
        .agg(F.count("*").alias("mentions"))
        .groupBy(*group_cols)
        .agg(
            argmax("descriptor", "mentions", has_text("descriptor")).alias(
                "top_descriptor"
            )
        )
    )
    return (
        with_overrepresentation(counts, *group_cols)
        .join(top_descriptors, group_cols)
        .select(
            *group_cols,
            "complaint_count",
            "type_count",
            percent("complaint_count", "area_total").alias("borough_pct"),
            "ratio",
            "top_descriptor",
        )
    )


def zip_overrepresentation(
    requests: DataFrame, min_count: int = 10, limit: int = 3
) -> DataFrame:
    """Return each zip code's most overrepresented complaint types with at least ``min_count`` requests there."""
    group_cols = ["incident_zip", "complaint_type"]
    counts = (
        requests.groupBy(*group_cols)
        .agg(F.count("*").alias("complaint_count"))
        .filter(has_valid_zip())
    )
    ratios = with_overrepresentation(counts, *group_cols)
    candidates = ratios.filter(
        has_text("complaint_type") & (F.col("complaint_count") >= min_count)
    )
    return top_per_group(
        candidates.select(*group_cols, "complaint_count", "ratio"),
        ["incident_zip"],
        [F.desc("ratio"), "complaint_type"],
        limit,
    )


def per_capita_volume(requests: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Return monthly requests per 100,000 residents by borough, for every month in which any borough has requests."""
    counts = checkpoint_rows(
        requests.filter(has_created_date())
        .groupBy(month_of("created_date").alias("month"), "borough")
        .agg(F.count("*").alias("complaint_count"))
        .join(boroughs.select("borough"), "borough")
    )
    return (
        boroughs.withColumn("months", counts.agg(F.collect_set("month")).scalar())
        .withColumn("month", F.explode("months"))
        .join(counts, ["month", "borough"], "left")
        .fillna({"complaint_count": 0})
        .selectExpr(
            "month",
            "borough",
            "complaint_count",
            "population",
            "if(population > 0, 100000D * complaint_count / population, NULL) AS per_100k",
        )
    )


def zip_rate_map(requests: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Return requests per 1,000 residents and heat share for every zip area, for a choropleth map."""
    counts = requests.groupBy(F.col("incident_zip").alias("zip")).agg(
        F.count("*").alias("complaint_count"),
        F.count_if(is_heat_complaint()).alias("heat_count"),
    )
    return (
        zip_areas.join(counts, "zip", "left")
        .fillna({"complaint_count": 0})
        .select(
            "zip",
            "borough",
            "population",
            "complaint_count",
            F.expr(
                "if(population > 0, 1000D * complaint_count / population, NULL) AS per_1000"
            ),
            percent("heat_count", "complaint_count").alias("pct_heat"),
        )
    )


def run_borough_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary metrics per borough."""
    return borough_scorecard(read_requests(spark, data_dir))


def run_monthly_borough_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by request volume in each month."""
    return monthly_borough_ranking(read_requests(spark, data_dir))


def run_complaint_family_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's breakdown by complaint family, e.g. all noise types combined."""
    return complaint_family_share(read_requests(spark, data_dir))


def run_zip_overrepresentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most overrepresented complaint types per zip code."""
    return zip_overrepresentation(read_requests(spark, data_dir))


def run_per_capita_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly request volume normalized by borough population."""
    return per_capita_volume(
        read_requests(spark, data_dir), read_table(spark, data_dir, "boroughs")
    )


def run_zip_rate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for a choropleth map of zip areas."""
    return zip_rate_map(
        read_requests(spark, data_dir), read_table(spark, data_dir, "zip_areas")
    )
