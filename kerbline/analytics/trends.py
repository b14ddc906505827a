"""Request volume trends. Requests are pre-aggregated, so every window runs over one row per calendar day or month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import percent
from kerbline.functions.rules import (
    has_created_date,
    has_known_borough,
    has_text,
    has_valid_zip,
)
from kerbline.functions.times import day_of, month_of
from kerbline.operators.calendar import fill_missing_days
from kerbline.sources.scratch import checkpoint_rows, checkpoint_with_metrics
from kerbline.sources.tables import read_requests


def daily_counts(requests: DataFrame, *group_cols: str) -> DataFrame:
    """Return the checkpointed ``complaint_count`` per group and creation ``day``, omitting days with no requests."""
    grouped = requests.filter(has_created_date()).groupBy(
        *group_cols, day_of("created_date").alias("day")
    )
    return checkpoint_rows(grouped.agg(F.count("*").alias("complaint_count")))


def year_over_year_volume(requests: DataFrame) -> DataFrame:
    """Compare monthly counts per borough and complaint type with the prior year, including drops to zero."""
    group_cols = ["borough", "complaint_type"]
    counts = (
        requests.filter(
            has_created_date() & has_known_borough() & has_text("complaint_type")
        )
        .groupBy(month_of("created_date").alias("month"), *group_cols)
        .count()
    )
    # Collect the bounds as epoch days, since mistyped years can fall outside Python's date range.
    month_bounds = (
        F.unix_date(F.add_months(F.min("month"), 12)),
        F.unix_date(F.max("month")),
    )
    counts, first_month, last_month = checkpoint_with_metrics(counts, *month_bounds)
    return (
        counts.selectExpr("month", *group_cols, "count AS this_year", "0L AS last_year")
        .union(counts.selectExpr("add_months(month, 12)", *group_cols, "0L", "count"))
        .filter(F.unix_date("month").between(first_month, last_month))
        .groupBy("month", *group_cols)
        .agg(
            F.sum("this_year").alias("complaint_count"),
            F.sum("last_year").alias("prior_count"),
        )
        .withColumn(
            "change_pct",
            percent(F.expr("complaint_count - prior_count"), "prior_count"),
        )
    )


def trend_decomposition(requests: DataFrame) -> DataFrame:
    """Decompose daily counts per known borough into trend (centred 7-day mean), weekly seasonality and remainder."""
    series = fill_missing_days(
        daily_counts(requests.filter(has_known_borough()), "borough"), ["borough"]
    )
    borough_window = "OVER (PARTITION BY borough)"
    weekday_window = "OVER (PARTITION BY borough, weekday(day))"
    rolling_window = "OVER (PARTITION BY borough ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)"
    weekday_effects = [
        f"max(if(weekday(day) = {weekday}, effect, NULL)) {borough_window}"
        for weekday in range(7)
    ]
    return (
        series.selectExpr(
            "*",
            f"if(count(*) {rolling_window} = 7, sum(complaint_count) {rolling_window} / 7, NULL) AS trend",
        )
        .selectExpr("*", f"avg(complaint_count - trend) {weekday_window} AS effect")
        .selectExpr("*", f"effect - ({' + '.join(weekday_effects)}) / 7 AS seasonal")
        .selectExpr("*", "complaint_count - trend - seasonal AS remainder")
        .selectExpr(
            "borough",
            "day",
            "complaint_count",
            "trend",
            *(
                f"if(abs({name}) <= 1e-9, 0D, {name}) AS {name}"
                for name in ("seasonal", "remainder")
            ),
        )
    )


def daily_volume_spikes(
    requests: DataFrame, baseline_days: int = 28, factor: int = 3, min_count: int = 5
) -> DataFrame:
    """Find days when a complaint type's count exceeds ``factor`` times its trailing mean, with distinct ZIP counts."""
    daily_totals = checkpoint_rows(
        requests.filter(has_created_date() & has_text("complaint_type"))
        .groupBy("complaint_type", day_of("created_date").alias("day"))
        .agg(
            F.count("*").alias("complaint_count"),
            F.count_distinct(F.when(has_valid_zip(), F.col("incident_zip"))).alias(
                "zips"
            ),
        )
    )
    baseline_window = (
        Window.partitionBy("complaint_type")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        daily_totals.withColumn(
            "earlier",
            F.coalesce(F.sum("complaint_count").over(baseline_window), F.lit(0)),
        )
        .filter(
            F.datediff("day", daily_totals.agg(F.min("day")).scalar()) >= baseline_days
        )
        .filter(
            f"complaint_count >= {min_count:d} AND complaint_count * {baseline_days:d} > earlier * {factor:d}"
        )
        .selectExpr(
            "complaint_type",
            "day",
            "complaint_count",
            f"earlier / {baseline_days:d} AS baseline",
            "zips",
        )
    )


def find_low_volume_days(daily_totals: DataFrame, radius_days: int = 14) -> DataFrame:
    """Find days whose count is below half the median of the ``radius_days`` days on either side."""
    # Explode each count to its neighbouring days, so each median covers at most ``2 * radius_days`` values.
    return (
        fill_missing_days(daily_totals.select("day", "complaint_count"))
        .selectExpr(
            "*", f"explode(sequence({-radius_days:d}, {radius_days:d})) AS distance"
        )
        .groupBy(F.date_add("day", "distance").alias("day"))
        .agg(
            F.expr("max(if(distance = 0, complaint_count, NULL)) AS request_count"),
            F.expr("median(if(distance = 0, NULL, complaint_count)) AS expected"),
        )
        .filter("2 * request_count < expected")
    )


def load_gap_days(requests: DataFrame) -> DataFrame:
    """Find days whose low volume suggests a missing or partial load that needs a backfill."""
    return find_low_volume_days(daily_counts(requests))


def hourly_demand_profile(requests: DataFrame) -> DataFrame:
    """Return volume for all 168 hours of the week per known borough and non-empty type; ``weekday`` 1 is Monday.

    The mean and maximum cover every occurrence of the hour in the overall date range of these requests, including
    those with a zero count. Both are null for a weekday that doesn't occur in that range.
    """
    group_cols = ["borough", "complaint_type"]
    hourly_stats = (
        requests.filter(
            has_created_date() & has_known_borough() & has_text("complaint_type")
        )
        .groupBy(
            *group_cols,
            day_of("created_date").alias("day"),
            F.hour("created_date").alias("hour"),
        )
        .count()
        .groupBy(*group_cols, F.expr("24 * weekday(day) + hour AS slot"))
        .agg(
            *map(
                F.expr,
                (
                    "sum(count) AS total",
                    "max(count) AS peak",
                    "min(day) AS first",
                    "max(day) AS last",
                ),
            )
        )
    )
    range_metrics = (
        F.weekday(F.min("first")),
        F.datediff(F.max("last"), F.min("first")) + 1,
    )
    hourly_stats, first_weekday, num_days = checkpoint_with_metrics(
        hourly_stats, *range_metrics
    )
    occurrences = f"nullif(({num_days or 0} + 6 - pmod(slot div 24 - {first_weekday or 0}, 7)) div 7, 0)"
    return (
        hourly_stats.groupBy(*group_cols)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(slot, struct(total, peak)))) AS week"
            )
        )
        .selectExpr(
            *group_cols,
            "posexplode(transform(sequence(0, 167), slot -> week[slot])) AS (slot, counts)",
        )
        .selectExpr(
            *group_cols,
            "int(slot div 24) + 1 AS weekday",
            "slot % 24 AS hour",
            "coalesce(counts.total, 0) AS complaint_count",
            f"coalesce(counts.total, 0) / {occurrences} AS mean_count",
            f"if({occurrences} IS NULL, NULL, coalesce(counts.peak, 0)) AS max_count",
        )
    )


def run_hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complaint volume by hour of the week, for crew scheduling."""
    return hourly_demand_profile(read_requests(spark, data_dir))


def run_year_over_year_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly volume year over year to control for seasonality."""
    return year_over_year_volume(read_requests(spark, data_dir))


def run_trend_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily volume into trend, weekly seasonality and remainder."""
    return trend_decomposition(read_requests(spark, data_dir))


def run_daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily volume spikes, such as those caused by storms, cold snaps and outages."""
    return daily_volume_spikes(read_requests(spark, data_dir))


def run_load_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List days with unusually low volume as backfill candidates."""
    return load_gap_days(read_requests(spark, data_dir))
