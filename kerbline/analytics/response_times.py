"""Response time metrics for service requests.

Medians and percentiles are exact, and use valid closures only: both dates present, and a duration
of at least zero and less than 30 days. Null and '' are treated as distinct agencies.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import percent, rounded_ratio
from kerbline.functions.rules import (
    CLOSED,
    MAX_CLOSURE_DURATION,
    closure_duration_micros,
    has_consistent_dates,
    has_known_borough,
    has_text,
    is_valid_closure,
)
from kerbline.functions.times import DAY, HOUR, day_of, micros_between, month_of
from kerbline.operators.calendar import fill_missing_days
from kerbline.operators.joins import join_null_safe, prepare_lookup_table
from kerbline.operators.quantiles import (
    expand_grouping_levels,
    cube_quantiles,
    exact_quantiles,
)
from kerbline.sources.scratch import checkpoint_rows, checkpoint_with_metrics
from kerbline.sources.tables import read_requests


def filter_valid_closures(requests: DataFrame) -> DataFrame:
    """Filter to valid closures and add their ``duration`` in microseconds."""
    return requests.filter(is_valid_closure()).withColumn(
        "duration", closure_duration_micros()
    )


def duration_quantiles(
    closures: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the closure count and duration quantiles per group, in microseconds."""
    return exact_quantiles(
        closures, group_cols, "duration", quantiles
    ).withColumnRenamed("size", "closures")


def median_durations(closures: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return duration_quantiles(closures, group_cols, {"median": 0.5})


def rounded_median_duration(
    requests: DataFrame, group_col: str, output_col: str, unit_micros: int
) -> DataFrame:
    """Return the median response time per group in units of ``unit_micros``, rounded to two decimals."""
    # The median is a multiple of half a microsecond, so doubling it gives an exact integer.
    rounded_median = rounded_ratio(
        F.expr("cast(2 * median AS bigint)"), F.lit(2 * unit_micros)
    )
    return median_durations(filter_valid_closures(requests), [group_col]).select(
        group_col, rounded_median.alias(output_col)
    )


def median_response_hours(requests: DataFrame) -> DataFrame:
    """Return each agency's median response time in hours, slowest first."""
    output_col = "median_response_hours"
    return rounded_median_duration(requests, "agency", output_col, HOUR).orderBy(
        F.desc(output_col), "agency"
    )


def median_response_days(requests: DataFrame) -> DataFrame:
    """Return each agency's median response time in days, slowest first."""
    output_col = "median_response_days"
    return rounded_median_duration(requests, "agency", output_col, DAY).orderBy(
        F.desc(output_col), "agency"
    )


def response_percentiles(requests: DataFrame) -> DataFrame:
    """Return p50, p90 and p99 response times in hours per agency and complaint type."""
    group_cols = ["agency", "complaint_type"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    hour_exprs = [f"{name} / {HOUR} AS {name}_hours" for name in quantiles]
    return duration_quantiles(
        filter_valid_closures(requests), group_cols, quantiles
    ).selectExpr(*group_cols, "closures", *hour_exprs)


def borough_response_gap(requests: DataFrame) -> DataFrame:
    """Compare each borough's median response time with the citywide median for the same complaint type."""
    group_cols = ["borough", "complaint_type"]
    closures = filter_valid_closures(
        requests.filter(has_known_borough() & has_text("complaint_type"))
    )
    # Duplicate each closure under a null borough, which represents the citywide rollup.
    rollup_rows = closures.selectExpr(
        "explode(array(borough, NULL)) AS borough", "complaint_type", "duration"
    )
    medians = checkpoint_rows(median_durations(rollup_rows, group_cols))
    city_medians = medians.filter("borough IS NULL").selectExpr(
        "complaint_type", "median AS city_median"
    )
    slower_counts = (
        closures.join(prepare_lookup_table(city_medians), "complaint_type")
        .groupBy(*group_cols, "city_median")
        .agg(F.expr("count_if(duration > city_median) AS slower_than_city"))
    )
    return slower_counts.join(medians, group_cols).selectExpr(
        *group_cols,
        "closures",
        f"median / {HOUR} AS borough_hours",
        f"city_median / {HOUR} AS city_hours",
        f"(median - city_median) / {HOUR} AS gap_hours",
        "slower_than_city",
    )


def volume_cube(requests: DataFrame) -> DataFrame:
    """Build a cube of request counts and median response times over month, borough and complaint type.

    The ``level`` bitmask distinguishes rolled-up dimensions from real nulls: 4 for month, 2 for borough, 1 for type.
    """
    dimensions = ["month", "borough", "complaint_type"]
    group_cols = ["level", *dimensions]
    requests = requests.withColumn("month", month_of("created_date"))
    expanded_counts = expand_grouping_levels(
        requests.groupBy(*dimensions).count(), dimensions
    )
    counts = expanded_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("complaint_count")
    )
    medians = cube_quantiles(
        filter_valid_closures(requests), dimensions, "duration", {"median": 0.5}
    )
    return join_null_safe(counts, medians, group_cols, "left").selectExpr(
        *group_cols,
        "complaint_count",
        "coalesce(size, 0) AS closures",
        f"median / {HOUR} AS median_hours",
    )


def response_exclusion_audit(requests: DataFrame) -> DataFrame:
    """Count the requests excluded from each agency's median, by reason."""
    conditions = {
        "no_created": "created_date IS NULL",
        "no_closed": "created_date IS NOT NULL AND closed_date IS NULL",
        "negative": "duration < 0",
        "too_long": f"duration >= {MAX_CLOSURE_DURATION}",
        "used": f"duration >= 0 AND duration < {MAX_CLOSURE_DURATION}",
        "instant": "duration = 0",
        "closed_without_date": f"status = '{CLOSED}' AND closed_date IS NULL",
    }
    return (
        requests.withColumn("duration", closure_duration_micros())
        .groupBy("agency")
        .agg(
            F.count("*").alias("requests"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
        )
        .withColumn("pct_used", percent("used", "requests"))
    )


def open_backlog_daily(requests: DataFrame) -> DataFrame:
    """Return daily opened, closed and backlog counts per agency, from the first to the last creation date."""
    events = F.array(
        F.struct(day_of("created_date").alias("day"), F.lit(True).alias("is_filing")),
        F.struct(day_of("closed_date").alias("day"), F.lit(False).alias("is_filing")),
    )
    daily_totals = (
        requests.filter(has_consistent_dates())
        .select("agency", F.inline(events))
        .groupBy("agency", "day")
        .agg(
            F.expr("count_if(is_filing) AS opened"),
            F.expr("count_if(NOT is_filing) AS closed"),
        )
    )
    daily_totals, last_created_day = checkpoint_with_metrics(
        daily_totals, F.expr("max(if(opened > 0, unix_date(day), NULL))")
    )
    backlog = F.sum(F.expr("opened - closed")).over(
        Window.partitionBy("agency").orderBy("day")
    )
    return fill_missing_days(
        daily_totals.filter(F.unix_date("day") <= last_created_day), ["agency"]
    ).withColumn("backlog", backlog)


def closure_curve(requests: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier estimate of the fraction of each agency's requests still open, by age in days.

    Unlike the median, this includes slow closures. Requests open at the latest creation time are right-censored.
    """
    counts_by_age = (
        requests.filter(has_consistent_dates())
        .withColumn("cut_off", requests.agg(F.max("created_date")).scalar())
        .withColumn(
            "age", micros_between("created_date", "least(closed_date, cut_off)")
        )
        .groupBy("agency", F.expr(f"cast(age div {DAY} AS int) AS age_days"))
        .agg(
            F.count("*").alias("ended"),
            F.expr("count_if(closed_date <= cut_off) AS closed"),
        )
    )
    agency_window = Window.partitionBy("agency")
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("ended").over(agency_window.orderBy(F.desc("age_days")))
        )
        .filter("closed > 0")
        .withColumn(
            "still_open",
            F.product(F.expr("1 - closed / at_risk")).over(
                agency_window.orderBy("age_days")
            ),
        )
        .select("agency", "age_days", "at_risk", "closed", "still_open")
    )


def run_median_response_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's median response time in hours."""
    return median_response_hours(read_requests(spark, data_dir))


def run_median_response_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's median response time in days, for the dashboard."""
    return median_response_days(read_requests(spark, data_dir))


def run_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 response times in hours, for setting service targets."""
    return response_percentiles(read_requests(spark, data_dir))


def run_borough_response_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare borough and citywide median response times per complaint type."""
    return borough_response_gap(read_requests(spark, data_dir))


def run_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute aggregates for every combination of month, borough and complaint type filters."""
    return volume_cube(read_requests(spark, data_dir))


def run_response_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests excluded from each agency's median, to assess its reliability."""
    return response_exclusion_audit(read_requests(spark, data_dir))


def run_open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's daily backlog of open requests."""
    return open_backlog_daily(read_requests(spark, data_dir))


def run_closure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each agency's requests still open, by age in days."""
    return closure_curve(read_requests(spark, data_dir))
