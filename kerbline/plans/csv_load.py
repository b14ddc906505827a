"""Bulk load downloaded CSV files. Invalid records are quarantined without affecting adjacent records."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.cleaning import clean
from kerbline.operators.ordered import compute_id_ranges, with_running_total
from kerbline.plans.request_table import (
    FILE_LEDGER,
    REQUESTS,
    ensure_request_table,
    insert_new,
    create_scratch_store,
)
from kerbline.schema import COLUMNS, KEY
from kerbline.sources.csv_files import LandedCsv, to_file_entries, quarantine_entries
from kerbline.sources.replay import land_csv_files
from kerbline.sources.scratch import checkpoint_rows, spooled
from kerbline.sources.store import Store, Transaction

_LEDGER_TYPES = {
    "file_id": "bigint",
    "file_name": "string",
    "file_size": "bigint",
    "modified_at": "timestamp",
    "state": "string",
    **dict.fromkeys(
        ("records", "rejected", "inserted", "skipped", "rows_before"), "bigint"
    ),
    "commit_no": "int",
}

# A file downloaded again under the same name counts as new, even if its size is unchanged.
_FILE_IDENTITY_COLUMNS = ["file_name", "file_size", "modified_at"]

# The top-level file or directory under the load path.
SOURCE_FILE_SQL = "substring_index(file_name, '/', 1) AS source_file"

ChunkCheck = Callable[[int, DataFrame], None]


class ChunkRejectedError(Exception):
    """Raised by a chunk check to roll the chunk back and stop the load."""


def load_csv(
    store: Store,
    path: str,
    chunks: int = 1,
    check: ChunkCheck | None = None,
    by_name: bool = False,
) -> None:
    """Load the CSV files at ``path`` that are not yet in the ledger, in ``chunks`` commits.

    Existing keys are not updated. For each new key, the first record by file and then position is inserted. A
    numbered series of files loads in numeric order unless ``by_name`` is set; other files load in name order.
    Files with missing columns, overlong records and records without a valid key are quarantined.

    ``check`` is called with each chunk's number and ledger rows after the write but before the commit.
    If it raises, or anything else fails, the chunk is rolled back and the next call resumes from it.
    """
    source = LandedCsv(store.spark, path, by_name=by_name)
    with store.transaction() as setup_transaction:
        setup_transaction.ensure(FILE_LEDGER, _LEDGER_TYPES)
        setup_transaction.add_columns(FILE_LEDGER, _LEDGER_TYPES)
    pending = checkpoint_rows(
        source.files.join(
            setup_transaction.read(FILE_LEDGER), _FILE_IDENTITY_COLUMNS, "left_anti"
        )
    )
    for chunk_no, (first_id, last_id) in enumerate(
        compute_id_ranges(pending, "file_id", chunks), start=1
    ):
        files = pending.filter(F.col("file_id").between(first_id, last_id))
        with store.transaction() as transaction:
            ledger_rows = _load_chunk(transaction, files, source.records(files))
            if check:
                check(chunk_no, ledger_rows)


def _load_chunk(
    transaction: Transaction, files: DataFrame, records: DataFrame
) -> DataFrame:
    ensure_request_table(transaction)
    rows_before = transaction.row_count(REQUESTS)
    validated_entries = (
        clean(to_file_entries(records))
        .withColumn(
            "fault",
            F.expr(
                f"coalesce(fault, if(record_no > 0 AND {KEY} IS NULL, 'no_key', NULL))"
            ),
        )
        .withColumn("text", F.expr("if(fault IS NULL, NULL, text)"))
    )
    with spooled(validated_entries) as entries:
        quarantine_entries(transaction, entries)
        valid_records = entries.filter("record_no > 0 AND fault IS NULL")
        order_cols = ["file_id", "record_no"]
        inserted = insert_new(
            transaction,
            valid_records.selectExpr(*COLUMNS, *order_cols, SOURCE_FILE_SQL),
            order_cols,
        )
        commit_metadata = {
            "commit_no": F.lit(transaction.number),
            "rows_before": F.lit(rows_before).cast("bigint"),
        }
        return transaction.append(
            FILE_LEDGER,
            _build_ledger_rows(files, entries, inserted).withColumns(commit_metadata),
        )


def _build_ledger_rows(
    files: DataFrame, entries: DataFrame, inserted: DataFrame
) -> DataFrame:
    return (
        files.unionByName(
            entries.select("file_id", "record_no", "fault"), allowMissingColumns=True
        )
        .unionByName(inserted.select("file_id", KEY), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            *(F.max(name).alias(name) for name in _FILE_IDENTITY_COLUMNS),
            F.expr(
                "if(bool_or(record_no = 0 AND fault IS NULL), 'loaded', 'refused') AS state"
            ),
            F.expr("count_if(record_no > 0) AS records"),
            F.expr("count_if(record_no > 0 AND fault IS NOT NULL) AS rejected"),
            F.count(KEY).alias("inserted"),
        )
        .withColumn("skipped", F.expr("records - rejected - inserted"))
    )


def file_ledger(store: Store) -> DataFrame:
    """Return the load status of each committed file, with the resulting request table row count as ``table_rows``."""
    ledger = with_running_total(
        store.read(FILE_LEDGER), "added", "inserted", "file_id", by=["commit_no"]
    )
    count_exprs = [
        "records",
        "rejected",
        "inserted",
        "skipped",
        "rows_before + added AS table_rows",
    ]
    return ledger.selectExpr("file_id", *_FILE_IDENTITY_COLUMNS, "state", *count_exprs)


def run_csv_load_table(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Load the files at ``csv_path`` (the archived files by default) and return the request table."""
    store = create_scratch_store(spark, data_dir)
    load_csv(store, csv_path or land_csv_files(spark, data_dir))
    return store.read(REQUESTS)


def run_csv_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a rollback: fail the last of three chunks just before its commit, resume, and return the ledger."""

    def reject_last_chunk(chunk_no: int, ledger_rows: DataFrame) -> None:
        if chunk_no == 3:
            raise ChunkRejectedError("rollback drill")

    store = create_scratch_store(spark, data_dir)
    landing_dir = land_csv_files(spark, data_dir)
    with suppress(ChunkRejectedError):
        load_csv(store, landing_dir, chunks=3, check=reject_last_chunk)
    reopened_store = Store(spark, store.root)
    load_csv(reopened_store, landing_dir)
    return file_ledger(reopened_store).drop(*_FILE_IDENTITY_COLUMNS)
