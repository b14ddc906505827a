"""Profile downloaded CSV files with arbitrary headers. All functions work on DataFrames of parsed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.parsing import is_blank
from kerbline.operators.ranking import top_per_group
from kerbline.quality.staged import MAX_SUSPECTS_SHOWN, is_suspect
from kerbline.sources.csv_files import (
    LandedCsv,
    parse_file_contents,
    get_field_by_name,
    get_valid_records,
)
from kerbline.sources.replay import land_csv_files
from kerbline.sources.scratch import spooled
from kerbline.sources.store import Store
from kerbline.sources.tables import read_archive, read_borough_names

CSV_PROFILE = "csv_profile"
CSV_SUSPECTS = "csv_suspects"


def explode_column_values(records: DataFrame) -> DataFrame:
    """Return one row per record and header position, with zero-based ``place``, ``column_name`` and ``value``.

    Short records are padded with '' and records with too many fields are dropped. The header row yields null
    values, so the columns of a header-only file still appear.
    """
    return (
        records.filter("size(fields) <= size(header)")
        .selectExpr("*", "posexplode_outer(header) AS (place, column_name)")
        .filter("place IS NOT NULL")
        .withColumn(
            "value", F.expr("if(record_no > 0, coalesce(get(fields, place), ''), NULL)")
        )
    )


def build_profile_aggregates() -> list[Column]:
    """Return the aggregate expressions that profile the output of :func:`explode_column_values`."""
    return [
        F.count("value").alias("row_count"),
        F.count_if(F.col("value").isNotNull() & is_blank("value")).alias("blank_count"),
        F.max(F.length("value")).alias("max_length"),
    ]


def profile_files(records: DataFrame, boroughs: Sequence[str]) -> DataFrame:
    """Return one profile row per file and column. ``suspect_rows`` is null for files missing an expected column."""
    flags = {
        "layout_ok": F.expr("missing_columns = ''"),
        "is_suspect": is_suspect(
            get_field_by_name("incident_zip"), get_field_by_name("status"), boroughs
        ),
    }
    return (
        explode_column_values(records.withColumns(flags))
        .groupBy("file_id", F.expr("place + 1 AS column_no"), "column_name")
        .agg(
            *build_profile_aggregates(),
            F.expr("bool_and(layout_ok) AS layout_ok"),
            F.expr("sum(if(layout_ok, int(is_suspect), NULL)) AS suspect_rows"),
        )
    )


def get_first_suspect_records(
    records: DataFrame, boroughs: Sequence[str], limit: int = MAX_SUSPECTS_SHOWN
) -> DataFrame:
    """Return the first ``limit`` suspect records from each file that has all the expected columns."""
    suspects = get_valid_records(records).filter(
        is_suspect(F.col("incident_zip"), F.col("status"), boroughs)
    )
    return top_per_group(suspects, ["file_id"], ["record_no"], limit).drop("place")


def write_profile(store: Store, path: str, boroughs: Sequence[str]) -> DataFrame:
    """Profile the files at ``path``, store the report and the first suspect records, and return the report."""
    # Parse the files once for both outputs; neither needs the raw text.
    parsed = LandedCsv(store.spark, path).records().withColumn("text", F.lit(""))
    with spooled(parsed) as records, store.transaction() as transaction:
        transaction.replace_all(
            {
                CSV_PROFILE: profile_files(records, boroughs),
                CSV_SUSPECTS: get_first_suspect_records(records, boroughs),
            }
        )
    return transaction.read(CSV_PROFILE)


def slice_records(records: DataFrame, start: int, length: int) -> DataFrame:
    """Return the raw text of ``length`` records per file from position ``start``, including malformed records."""
    if start < 1 or length < 0:
        raise ValueError("a slice starts at 1 or later and has no negative length")
    return records.filter(
        F.col("record_no").between(start, start + length - 1)
    ).selectExpr(
        "file_id",
        "record_no",
        "size(fields) AS field_count",
        "size(header) AS column_count",
        "text",
    )


def run_csv_profile_report(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Profile the files at ``csv_path``, defaulting to the archived files."""
    path = csv_path or land_csv_files(spark, data_dir)
    return write_profile(
        Store.temporary(spark), path, read_borough_names(spark, data_dir)
    )


def run_csv_row_slice(
    spark: SparkSession, data_dir: str, start: int = 11, length: int = 10
) -> DataFrame:
    """Return the same range of raw records from every archived file."""
    return slice_records(
        parse_file_contents(read_archive(spark, data_dir, "csv_files")), start, length
    )
