"""Data quality checks on the stored table, for issues that loading misses because each value is valid on its own."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import percent
from kerbline.functions.rules import (
    CLOSED,
    STATUSES,
    has_known_borough,
    has_text,
    has_valid_zip,
    has_valid_coordinates,
)
from kerbline.functions.times import month_of
from kerbline.operators.joins import prepare_lookup_table
from kerbline.sources.tables import read_borough_names, read_requests, read_table

CATEGORICAL_COLUMNS = ("agency", "complaint_type", "location_type", "borough", "status")


def stored_table_audit(
    requests: DataFrame, boroughs: Sequence[str], zip_areas: DataFrame
) -> DataFrame:
    """Count the requests that violate each rule by creation month, to show when data quality degraded."""
    is_listed_borough = F.col("borough").isin(list(boroughs))
    rules = {
        "closed_before_filed": F.expr("closed_date < created_date"),
        "closed_without_date": F.expr(f"status = '{CLOSED}' AND closed_date IS NULL"),
        "open_with_closed_date": F.expr(
            f"status != '{CLOSED}' AND closed_date IS NOT NULL"
        ),
        "unknown_status": F.col("status").isNull() | ~F.col("status").isin(*STATUSES),
        "no_agency": ~has_text("agency"),
        "no_complaint_type": ~has_text("complaint_type"),
        "no_borough": ~has_known_borough(),
        "unlisted_borough": has_known_borough() & ~is_listed_borough,
        "no_usable_zip": ~has_valid_zip(),
        "unlisted_zip": has_valid_zip() & F.col("zip_borough").isNull(),
        "zip_of_other_borough": is_listed_borough & F.expr("borough != zip_borough"),
        "no_usable_position": ~F.coalesce(has_valid_coordinates(), F.lit(False)),
    }
    counts = [
        F.struct(F.lit(name).alias("rule"), F.count_if(rule).alias("failing"))
        for name, rule in rules.items()
    ]
    zip_boroughs = prepare_lookup_table(
        zip_areas.selectExpr("zip AS incident_zip", "borough AS zip_borough")
    )
    return (
        requests.join(zip_boroughs, "incident_zip", "left")
        .groupBy(month_of("created_date").alias("month"))
        .agg(F.count("*").alias("requests"), F.array(*counts).alias("counts"))
        .select("month", F.inline("counts"), "requests")
        .withColumn("pct_failing", percent("failing", "requests"))
    )


def spelling_variants(
    requests: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Find values that differ from the most frequent spelling (``usual_value``) only in case, accents or whitespace.

    Analyses compare strings exactly, so each variant appears as a separate borough, type or agency on the dashboard.
    """
    single_spaced = r"trim(regexp_replace(value, r'\p{IsWhite_Space}+', ' '))"
    window = Window.partitionBy("folded").orderBy(F.desc("requests"), "value")
    return (
        requests.unpivot([], list(columns), "column_name", "value")
        .filter(has_text("value"))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("requests"))
        .withColumn(
            "folded",
            F.expr(f"concat(column_name, ':', {single_spaced}) COLLATE UNICODE_CI_AI"),
        )
        .withColumns(
            {
                "usual_value": F.first("value").over(window),
                "usual_requests": F.first("requests").over(window),
            }
        )
        .filter("value != usual_value")
        .drop("folded")
    )


def run_stored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the consistency of the stored requests by month."""
    zip_areas = read_table(spark, data_dir, "zip_areas")
    return stored_table_audit(
        read_requests(spark, data_dir), read_borough_names(spark, data_dir), zip_areas
    )


def run_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inconsistently spelled category values to be corrected upstream."""
    return spelling_variants(read_requests(spark, data_dir))
