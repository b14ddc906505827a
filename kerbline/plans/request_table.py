"""Create, load, read and migrate the stored request table.

``unique_key`` is the primary key, which every load enforces through :func:`insert_new`. Instead of using
indexes, files are partitioned by creation month and sorted by the columns that lookups filter on.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.rules import HEAT_COMPLAINT_TYPE
from kerbline.functions.times import midnight, month_of
from kerbline.operators.keys import first_per_key
from kerbline.schema import KEY, REQUEST_TYPES, VALUE_COLUMNS
from kerbline.sources.store import Store, Transaction
from kerbline.sources.tables import read_requests, table_path

REQUESTS = "service_requests"

# Ledgers that track which inputs have already been loaded into the table.
PAGE_LEDGER = "page_ledger"
FILE_LEDGER = "file_ledger"
DAY_LEDGER = "day_ledger"


def ensure_request_table(
    transaction: Transaction, lineage_types: Mapping[str, str] | None = None
) -> None:
    """Create the table if it does not exist, and add any lineage columns in ``lineage_types``."""
    sort_by = ["borough", "complaint_type", "agency"]
    transaction.ensure(
        REQUESTS, REQUEST_TYPES, key=[KEY], month_column="created_date", sort_by=sort_by
    )
    transaction.add_columns(REQUESTS, lineage_types or {})


def with_null_lineage_columns(transaction: Transaction, df: DataFrame) -> DataFrame:
    """Add nulls for lineage columns that other load types added to the table and that ``df`` lacks."""
    column_types = transaction.tables[REQUESTS].types
    missing_columns = [
        name
        for name in column_types
        if name not in REQUEST_TYPES and name not in df.columns
    ]
    return df.select(
        "*",
        *(F.lit(None).cast(column_types[name]).alias(name) for name in missing_columns),
    )


def reset_request_table(store: Store) -> None:
    """Drop the table and its load ledgers, if they exist, and recreate the table empty."""
    with store.transaction() as transaction:
        for name in (REQUESTS, PAGE_LEDGER, FILE_LEDGER, DAY_LEDGER):
            transaction.drop(name)
        ensure_request_table(transaction)


def write_requests(store: Store, requests: DataFrame) -> None:
    """Overwrite the table with typed rows whose keys are known to be unique."""
    with store.transaction() as transaction:
        ensure_request_table(transaction)
        transaction.replace(REQUESTS, with_null_lineage_columns(transaction, requests))


def import_requests(store: Store, requests: DataFrame) -> None:
    """Write external rows with :func:`write_requests`, raising ``ValueError`` on null or duplicate keys."""
    key_violation = (
        requests.groupBy(KEY).count().filter(f"count > 1 OR {KEY} IS NULL").first()
    )
    if key_violation:
        raise ValueError(
            f"{key_violation['count']} rows have the key {key_violation[KEY]}"
        )
    write_requests(store, requests.select(*REQUEST_TYPES))


def create_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store whose request table is a shallow clone of the one in ``data_dir``."""
    store = Store.temporary(spark)
    with store.transaction() as transaction:
        ensure_request_table(transaction)
        transaction.link(REQUESTS, table_path(data_dir, REQUESTS))
    return store


def insert_new(
    transaction: Transaction, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Insert typed rows whose keys are not yet stored, keeping the first row per key by ``order_by``.

    Rows with a null key are ignored. Returns the inserted rows with all the columns of ``df``.
    """
    ensure_request_table(transaction)
    keyed_rows = df.filter(f"{KEY} IS NOT NULL")
    new_rows = first_per_key(keyed_rows, [KEY], order_by).join(
        transaction.matching(REQUESTS, keyed_rows), KEY, "left_anti"
    )
    return transaction.append(
        REQUESTS, with_null_lineage_columns(transaction, new_rows)
    ).select(*df.columns)


def lookup(
    store: Store,
    created_from: date | None = None,
    created_before: date | None = None,
    borough: str | None = None,
    complaint_type: str | None = None,
    agency: str | None = None,
) -> DataFrame:
    """Return the stored requests that match all given filters, pruning month partitions outside the date range."""
    last_day = created_before - timedelta(days=1) if created_before else None
    requests = store.snapshot().read(REQUESTS, created_from, last_day)
    if created_from:
        requests = requests.filter(F.col("created_date") >= midnight(created_from))
    if created_before:
        requests = requests.filter(F.col("created_date") < midnight(created_before))
    for name, value in {
        "borough": borough,
        "complaint_type": complaint_type,
        "agency": agency,
    }.items():
        if value is not None:
            requests = requests.filter(F.col(name) == value)
    return requests


def mirror(requests: DataFrame, target: Store) -> DataFrame:
    """Overwrite another store's request table, read it back, and return a reconciliation report.

    Raises ``ValueError`` without committing unless the source begins with the twelve request columns and
    the written Parquet footers match the source's column names, order and types.
    """
    if requests.dtypes[: len(REQUEST_TYPES)] != list(REQUEST_TYPES.items()):
        raise ValueError(
            f"the source has the columns {requests.dtypes}, not those of a request table"
        )
    with target.transaction() as transaction:
        transaction.drop(REQUESTS)
        ensure_request_table(transaction, dict(requests.dtypes))
        transaction.replace(REQUESTS, requests)
        _require_same_columns(requests.dtypes, transaction.file_types(REQUESTS))
    return compare_tables(requests, transaction.read(REQUESTS))


def mirror_files(path: str, target: Store) -> DataFrame:
    """Run :func:`mirror` on Parquet files, whose merged schema must be exactly the twelve request columns."""
    requests = target.spark.read.parquet(path, mergeSchema=True)
    _require_same_columns(list(REQUEST_TYPES.items()), requests.dtypes)
    return mirror(requests, target)


def _require_same_columns(
    expected: list[tuple[str, str]], actual: list[tuple[str, str]]
) -> None:
    if actual != expected:
        raise ValueError(f"found the columns {actual} instead of {expected}")


def compare_tables(source: DataFrame, target: DataFrame) -> DataFrame:
    """Report both row counts, the missing or mismatched key count, and target statistics per creation month."""
    _require_same_columns(source.dtypes, target.dtypes)

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(KEY, F.struct(*VALUE_COLUMNS).alias(side))

    month = month_of("created_date").alias("month")
    mismatches = (
        pack_values(source, "source")
        .join(pack_values(target, "mirror"), KEY, "full")
        .filter("source IS DISTINCT FROM mirror")
        .select(
            month_of("coalesce(source, mirror).created_date").alias("month"),
            F.lit("differing").alias("side"),
        )
    )
    return (
        target.select(
            month, F.lit("mirror").alias("side"), KEY, "closed_date", "descriptor"
        )
        .unionByName(
            source.select(month, F.lit("source").alias("side")),
            allowMissingColumns=True,
        )
        .unionByName(mismatches, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            *(
                F.expr(f"count_if(side = '{side}') AS {side}_rows")
                for side in ("source", "mirror", "differing")
            ),
            F.min(KEY).alias("min_key"),
            F.max(KEY).alias("max_key"),
            F.count("closed_date").alias("closed_rows"),
            F.expr("coalesce(sum(length(descriptor)), 0) AS descriptor_chars"),
        )
    )


def run_request_lookup(
    spark: SparkSession,
    data_dir: str,
    created_from: date | None = date(2023, 1, 1),
    created_before: date | None = date(2023, 4, 1),
    borough: str | None = "BRAMMOCK",
    complaint_type: str | None = HEAT_COMPLAINT_TYPE,
    agency: str | None = "HSGB",
) -> DataFrame:
    """Write the requests in ``data_dir`` to a scratch store, and return those matching the filters."""
    store = Store.temporary(spark)
    write_requests(store, read_requests(spark, data_dir))
    return lookup(store, created_from, created_before, borough, complaint_type, agency)


def run_table_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the requests in ``data_dir`` to a scratch store, and return a reconciliation report."""
    return mirror_files(table_path(data_dir, REQUESTS), Store.temporary(spark))
