"""Audit source API responses and reconcile the stored table against them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.parsing import parse_key
from kerbline.functions.times import month_of
from kerbline.operators.cleaning import clean
from kerbline.operators.keys import BatchKeyFilter, last_per_key
from kerbline.schema import COLUMNS, KEY, VALUE_COLUMNS
from kerbline.sources.api_pages import page_records, record_type, with_records
from kerbline.sources.scratch import checkpoint_rows
from kerbline.sources.tables import read_archive, read_requests


def paging_audit(pages: DataFrame) -> DataFrame:
    """Report each run's failed attempts, offsets that never succeeded, page overlaps and whether paging finished.

    The source paginates by a non-unique date, so adjacent pages can duplicate one record and miss
    another. Records and keys are counted on the first successful page for each offset.
    """
    offset_stats = (
        with_records(pages, record_type([KEY]))
        .groupBy("run_id", "page_offset")
        .agg(
            F.count("*").alias("attempts"),
            F.expr("count_if(records IS NULL) AS failed_attempts"),
            F.expr(
                f"min_by(records.{KEY}, if(records IS NULL, NULL, page_id)) AS raw_keys"
            ),
        )
    )
    # Attach offset-level metrics to each offset's first record, so one parse yields both offset and record counts.
    metric_exprs = {
        "attempts": "if(is_first, attempts, 0)",
        "failed_attempts": "if(is_first, failed_attempts, 0)",
        "lost_offsets": "int(attempts = failed_attempts)",
        "records": "int(place IS NOT NULL)",
    }
    key_stats = (
        offset_stats.selectExpr("*", "posexplode_outer(raw_keys) AS (place, raw_key)")
        .withColumn("is_first", F.expr("coalesce(place, 0) = 0"))
        .groupBy("run_id", parse_key("raw_key").alias(KEY))
        .agg(
            *(
                F.expr(f"sum({metric_expr}) AS {name}")
                for name, metric_expr in metric_exprs.items()
            ),
            F.expr("min(page_offset) < max(page_offset) AS at_several_offsets"),
            F.expr(
                "bool_or(place IS NULL AND attempts > failed_attempts) AS reached_end"
            ),
        )
    )
    return key_stats.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in metric_exprs),
        F.count(KEY).alias("distinct_keys"),
        F.expr(f"count_if({KEY} IS NOT NULL AND at_several_offsets) AS overlap_keys"),
        F.bool_or("reached_end").alias("reached_end"),
    )


def field_drift(pages: DataFrame) -> DataFrame:
    """Count each top-level field's occurrences per run, to detect schema drift before conforming hides it."""
    expected_fields = F.lit(list(COLUMNS))
    # Add one null-key sentinel entry per object. Sentinels count the run's objects and are then
    # exploded into the expected fields, so a field absent from every record still gets a row.
    entries_expr = "concat(map_entries(record), array(struct(string(NULL) AS key, string(NULL) AS value)))"
    field_counts = (
        with_records(pages, "map<string, string>")
        .selectExpr("run_id", "explode_outer(records) AS record")
        .selectExpr("run_id", f"inline({entries_expr})")
        .groupBy("run_id", "key")
        .agg(
            F.expr("count_if(key IS NULL) AS objects"),
            F.count("value").alias("present"),
            F.expr("count(key) - count(value) AS explicit_nulls"),
        )
        .withColumn(
            "field",
            F.explode(
                F.when(F.col("key").isNull(), expected_fields).otherwise(F.array("key"))
            ),
        )
        .groupBy("run_id", "field")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("objects", "present", "explicit_nulls")
            )
        )
    )
    drift = (
        F.when(~F.col("field").isin(*COLUMNS), "unexpected")
        .when(F.expr("present = 0"), "absent")
        .otherwise("none")
    )
    run_records = F.max("objects").over(Window.partitionBy("run_id"))
    return field_counts.select(
        "run_id",
        "field",
        run_records.alias("run_records"),
        "present",
        "explicit_nulls",
        drift.alias("drift"),
    )


def reconcile_month(pages: DataFrame, requests: DataFrame, month: date) -> DataFrame:
    """Return the requests that differ between the latest source records and the stored table.

    A key is compared if its ``created_date`` falls in the month on either side. Before the join, each side is
    filtered to its own rows for that month plus rows matching the other side's keys for that month.
    """
    first_day = month.replace(day=1)
    in_month = month_of("created_date").eqNullSafe(first_day)
    records = clean(page_records(pages), keep_empty_text=True).filter(
        f"{KEY} IS NOT NULL"
    )
    source = checkpoint_rows(last_per_key(records, [KEY], ["page_id", "record_no"]))

    def select_in_scope(df: DataFrame, other_df: DataFrame, side: str) -> DataFrame:
        redated = BatchKeyFilter(other_df.filter(in_month), KEY).narrow(
            df.filter(~in_month)
        )
        values = F.struct(*VALUE_COLUMNS, in_month.alias("in_month"))
        return df.filter(in_month).union(redated).select(KEY, values.alias(side))

    column_diff_sql = ", ".join(
        f"if(source.{name} <=> stored.{name}, NULL, '{name}')" for name in VALUE_COLUMNS
    )
    return (
        select_in_scope(source, requests, "source")
        .join(select_in_scope(requests, source, "stored"), KEY, "full")
        .filter("source.in_month OR stored.in_month")
        .selectExpr(
            KEY,
            """CASE WHEN stored IS NULL THEN 'missing_in_table'
                    WHEN source IS NULL THEN 'missing_in_source'
                    ELSE 'different' END AS finding""",
            f"if(stored IS NULL OR source IS NULL, NULL, concat_ws(',', {column_diff_sql})) AS differing_columns",
        )
        .filter("differing_columns IS DISTINCT FROM ''")
    )


def run_api_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archived downloads for completeness."""
    return paging_audit(read_archive(spark, data_dir, "api_pages"))


def run_api_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across the archived downloads."""
    return field_drift(read_archive(spark, data_dir, "api_pages"))


def run_source_table_reconcile(
    spark: SparkSession, data_dir: str, month: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the missing or stale requests for one month."""
    return reconcile_month(
        read_archive(spark, data_dir, "api_pages"),
        read_requests(spark, data_dir),
        month,
    )
