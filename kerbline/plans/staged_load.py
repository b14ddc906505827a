"""Load the staging area: one bulk download that is split into fields but not yet cleaned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.parsing import is_unset, parse_key
from kerbline.operators.cleaning import clean
from kerbline.plans.request_table import (
    REQUESTS,
    insert_new,
    reset_request_table,
    create_scratch_store,
)
from kerbline.schema import KEY, VALUE_COLUMNS
from kerbline.sources.store import Store
from kerbline.sources.tables import read_table

STAGED_QUARANTINE = "staged_quarantine"


def load_staged(store: Store, staged: DataFrame) -> DataFrame:
    """Insert the first row for each new key, quarantine the rest, and return the quarantined rows.

    Invalid dates and coordinates become null and never cause a row to be rejected. Row numbers are only
    meaningful within one download, so quarantined rows are tagged with the load's ``commit_no``.
    """
    with store.transaction() as transaction:
        inserted = insert_new(transaction, clean(staged), ["row_no"])
        skipped = _find_skipped_rows(staged, inserted).withColumn(
            "commit_no", F.lit(transaction.number)
        )
        return transaction.append(STAGED_QUARANTINE, skipped)


def _find_skipped_rows(staged: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return the raw rows that were not inserted, with a ``reason`` and, for duplicates, the ``kept_row_no``."""
    raw = staged.select(
        "row_no", F.col(KEY).alias("raw_key"), *VALUE_COLUMNS
    ).withColumn(KEY, parse_key("raw_key"))
    keyless = raw.filter(f"{KEY} IS NULL").withColumn(
        "reason", F.when(is_unset("raw_key"), "no_key").otherwise("bad_key")
    )
    # Both join inputs are plain scans, which lets Spark split skewed partitions.
    duplicates = (
        raw.filter(f"{KEY} IS NOT NULL")
        .join(inserted.selectExpr(KEY, "row_no AS kept_row_no"), KEY, "left")
        .filter("row_no IS DISTINCT FROM kept_row_no")
        .withColumn(
            "reason", F.expr("if(kept_row_no IS NULL, 'already_stored', 'repeat')")
        )
    )
    return duplicates.unionByName(keyless, allowMissingColumns=True)


def run_bulk_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged rows into the request table, and return each skipped row with its reason."""
    skipped = load_staged(
        create_scratch_store(spark, data_dir),
        read_table(spark, data_dir, "staged_rows"),
    )
    return skipped.select("row_no", "raw_key", KEY, "reason", "kept_row_no")


def run_table_reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the request table, reload it from the staging area, and return it."""
    store = create_scratch_store(spark, data_dir)
    reset_request_table(store)
    load_staged(store, read_table(spark, data_dir, "staged_rows"))
    return store.read(REQUESTS)
