"""Data profiling for the staging table, run before it is loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.parsing import is_blank, is_unset
from kerbline.functions.rules import CLOSED, IN_PROGRESS, UNSPECIFIED
from kerbline.operators.cleaning import PARSERS, clean
from kerbline.operators.ordered import slice_by_position
from kerbline.operators.ranking import argmax
from kerbline.schema import COLUMNS, KEY
from kerbline.sources.tables import read_borough_names, read_table

MAX_SUSPECTS_SHOWN = 20


def profile_columns(
    df: DataFrame, columns: Sequence[str] = COLUMNS, blank_separators: bool = True
) -> DataFrame:
    """Return one row per string column with its row count, blank count and maximum length in code points.

    With ``blank_separators``, the control characters U+001C to U+001F count as whitespace, as they do in Python.
    """
    blank_counts = F.array(
        *(F.count_if(is_blank(name, blank_separators)) for name in columns)
    )
    max_lengths = F.array(
        *(F.expr(f"coalesce(max(length(`{name}`)), 0)") for name in columns)
    )
    return (
        df.agg(
            F.count("*").alias("row_count"),
            blank_counts.alias("blanks"),
            max_lengths.alias("lengths"),
        )
        .select("*", F.posexplode(F.lit(list(columns))).alias("place", "column_name"))
        .selectExpr(
            "column_name",
            "place + 1 AS column_no",
            "row_count",
            "blanks[place] AS blank_count",
            "lengths[place] AS max_length",
        )
    )


def profile_sample(staged: DataFrame, sample_size: int = 200_000) -> DataFrame:
    """Estimate a column profile from a uniform sample of about ``sample_size`` rows.

    Rows are sampled by a hash of ``row_no``, so the sample doesn't depend on partitioning or on retries.
    With the default size, the standard error of ``blank_share`` is at most 0.0012.
    """
    total_rows = staged.count()
    if total_rows > sample_size:
        staged = staged.filter(
            F.xxhash64("row_no") < 2**64 * sample_size // total_rows - 2**63
        )
    return profile_columns(staged, blank_separators=False).selectExpr(
        "column_name",
        f"{total_rows}L AS table_rows",
        "row_count AS sample_rows",
        "try_divide(blank_count, row_count) AS blank_share",
        "max_length",
    )


def is_suspect(incident_zip: Column, status: Column, boroughs: Sequence[str]) -> Column:
    """Flag likely column shifts: a borough in the zip or status column, or a status in the zip column."""
    boroughs = [*boroughs, UNSPECIFIED]
    return incident_zip.isin(*boroughs, IN_PROGRESS, CLOSED) | status.isin(boroughs)


def shifted_rows(
    staged: DataFrame, boroughs: Sequence[str], limit: int = MAX_SUSPECTS_SHOWN
) -> DataFrame:
    """Return the first ``limit`` rows with a suspected column shift, each with the total count of such rows."""
    suspects = staged.filter(
        is_suspect(F.col("incident_zip"), F.col("status"), boroughs)
    )
    return (
        suspects.orderBy("row_no")
        .limit(limit)
        .withColumn("suspect_total", suspects.agg(F.count("*")).scalar())
    )


def cleaning_loss_report(staged: DataFrame) -> DataFrame:
    """Count blank, parsed and silently nulled values per typed column, and report the most frequent nulled value."""

    def classify_outcome(name: str) -> Column:
        outcome = (
            F.when(is_unset(name), "blank")
            .when(PARSERS[name](name).isNull(), "lost")
            .otherwise("parsed")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            outcome.alias("outcome"),
            F.col(name).alias("raw"),
        )

    counts = (
        staged.select(F.inline(F.array(*(classify_outcome(name) for name in PARSERS))))
        .groupBy(
            "column_name",
            "outcome",
            F.expr("if(outcome = 'lost', raw, NULL) AS lost_value"),
        )
        .agg(F.count("*").alias("copies"))
    )
    typed_columns = staged.sparkSession.range(1).select(
        F.explode(F.lit(list(PARSERS))).alias("column_name")
    )
    return (
        counts.unionByName(typed_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(if(outcome = '{kind}', copies, 0)) AS {kind}")
                for kind in ("blank", "parsed", "lost")
            ),
            argmax("lost_value", "copies", F.expr("outcome = 'lost'")).alias(
                "top_lost_value"
            ),
            F.expr("max(if(outcome = 'lost', copies, 0)) AS top_lost_count"),
        )
    )


def duplicate_key_conflicts(staged: DataFrame) -> DataFrame:
    """Report duplicate keys and whether deduplicating to the first row would lose a ``closed_date``."""
    versions = (
        clean(staged)
        .filter(f"{KEY} IS NOT NULL")
        .groupBy(*COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("row_no").alias("lowest"),
            F.max("row_no").alias("highest"),
        )
    )
    return (
        versions.groupBy(KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("lowest").alias("first_row_no"),
            F.max("highest").alias("last_row_no"),
            F.expr(
                "coalesce(min(lowest) FILTER (WHERE closed_date IS NOT NULL) > min(lowest), false) AS closure_lost"
            ),
        )
        .filter("copies > 1")
    )


def run_profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the staging table."""
    return profile_columns(read_table(spark, data_dir, "staged_rows"))


def run_profile_sample_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a sample of the staging table, for a quick estimate at any table size."""
    return profile_sample(read_table(spark, data_dir, "staged_rows"))


def run_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return examples of staged rows with values in the wrong columns."""
    return shifted_rows(
        read_table(spark, data_dir, "staged_rows"), read_borough_names(spark, data_dir)
    )


def run_staged_row_slice(
    spark: SparkSession, data_dir: str, start: int = 101, length: int = 50
) -> DataFrame:
    """Return a slice of raw rows by position, for inspecting a corrupt section of the download."""
    return slice_by_position(
        read_table(spark, data_dir, "staged_rows"), "row_no", start, length
    )


def run_cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staged values that type conversion would turn into null."""
    return cleaning_loss_report(read_table(spark, data_dir, "staged_rows"))


def run_duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplicating the staging table by key would discard."""
    return duplicate_key_conflicts(read_table(spark, data_dir, "staged_rows"))
